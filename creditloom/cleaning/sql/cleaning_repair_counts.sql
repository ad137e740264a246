-- uses: surviving_customers, tidy_loans, cleaned_loans, tidy_repayments, usable_defaulters
SELECT dataset, unnest(repairs) AS repair, rows_kept, unnest(counts) AS rows_changed,
    rows_changed / nullif(rows_kept, 0) AS changed_share
FROM (
    SELECT 'customers', count(*), ['length_filled', 'state_replaced'],
        [count(*) - count(parsed_years), count(*) FILTER (length(addr_state) > 2)]
    FROM surviving_customers
    UNION ALL
    SELECT 'loans', count(*), ['term_lost', 'purpose_replaced'],
        [count(*) - count(loan_term_years), count(*) FILTER (loan_purpose = 'Other')
            - (SELECT count(*) FROM tidy_loans WHERE first_missing IS NULL AND purpose = 'Other')]
    FROM cleaned_loans
    UNION ALL
    SELECT 'repayments', count(*), ['total_repaired', 'date_cleared'],
        [count(*) FILTER (repaired <> total_pymnt), count(*) FILTER (
            0 IN (TRY_CAST(last_pymnt_d AS DOUBLE), TRY_CAST(next_pymnt_d AS DOUBLE)))]
    FROM tidy_repayments
    WHERE first_missing IS NULL AND repaired <> 0
    UNION ALL
    SELECT 'defaulters', count(*), ['counter_filled', 'counter_truncated'],
        [count(*) FILTER (list_count(counters) < 4),
            count(*) FILTER (counters IS DISTINCT FROM [trunc(each) FOR each IN counters])]
    FROM (
        SELECT [delinq_2yrs, pub_rec, pub_rec_bankruptcies, inq_last_6mths] AS counters
        FROM usable_defaulters
    )
) AS counted(dataset, rows_kept, repairs, counts)
