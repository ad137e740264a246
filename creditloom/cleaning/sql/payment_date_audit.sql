-- uses: tidy_repayments
WITH dates AS (
    SELECT unnest(['last_payment_date', 'next_payment_date']) AS audited,
        unnest([last_pymnt_d, next_pymnt_d]) AS text
    FROM tidy_repayments
    WHERE first_missing IS NULL AND repaired <> 0
)
SELECT column_name, count(audited) AS total_rows, count(audited) - count(text) AS null_dates,
    count(*) FILTER (TRY_CAST(text AS DOUBLE) = 0) AS zero_dates,
    count(text) - zero_dates AS other_dates
FROM (VALUES ('last_payment_date'), ('next_payment_date')) AS names(column_name)
LEFT JOIN dates ON audited = column_name
GROUP BY column_name
