-- uses: keyed_extract
WITH loans AS (
    SELECT nullif(trim(grade, ' '), '') AS grade,
        coalesce(loan_status ILIKE '%charged off%', false) AS is_lost,
        coalesce(loan_status ILIKE '%fully paid%', false) AND NOT is_lost AS is_paid,
        CASE WHEN NOT (is_lost OR is_paid) THEN DATE '2023-12-31'
            WHEN regexp_full_match(last_pymnt_d, '[A-Z][a-z]{2}-[1-9][0-9]{3}')
            THEN try_strptime(last_pymnt_d, '%b-%Y') END AS last_seen,
        greatest(0, date_diff('month', issue_month, last_seen))::INT AS months_on_book
    FROM keyed_extract
    WHERE issue_month IS NOT NULL
),
ages AS (
    SELECT grade, months_on_book,
        (sum(count(*)) OVER (PARTITION BY grade ORDER BY months_on_book DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_lost) AS charged_off, count(*) FILTER (is_paid) AS paid_off
    FROM loans
    GROUP BY grade, months_on_book
)
SELECT *, sum(charged_off / at_risk * (
    SELECT coalesce(product(1 - (young.charged_off + young.paid_off) / young.at_risk), 1)
    FROM ages AS young
    WHERE young.grade IS NOT DISTINCT FROM ages.grade AND young.months_on_book < ages.months_on_book
)) OVER (PARTITION BY grade ORDER BY months_on_book) AS incidence
FROM ages
