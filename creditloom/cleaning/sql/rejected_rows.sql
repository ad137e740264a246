-- uses: tidy_customers, tidy_loans, tidy_repayments
SELECT 'customers' AS dataset, member_id AS record_key,
    CASE WHEN copy_no > 1 THEN 'duplicate' ELSE 'missing_annual_inc' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY customer) AS copy_no
    FROM tidy_customers AS customer)
WHERE copy_no > 1 OR annual_inc IS NULL
UNION ALL
SELECT 'loans', loan_id, 'missing_' || first_missing FROM tidy_loans WHERE first_missing IS NOT NULL
UNION ALL
SELECT 'repayments', loan_id, coalesce('missing_' || first_missing, 'zero_total')
FROM tidy_repayments
WHERE first_missing IS NOT NULL OR repaired = 0
