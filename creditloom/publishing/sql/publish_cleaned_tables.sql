-- uses: cleaned_customers, cleaned_loans, cleaned_repayments, delinquencies, record_details
SELECT 'customers' AS table_name, 16 AS column_count, count(*) AS row_count,
    count(*) - count(member_id) AS null_keys, count(DISTINCT member_id) AS distinct_keys
FROM cleaned_customers
UNION ALL
SELECT 'loans', 12, count(*), count(*) - count(loan_id), count(DISTINCT loan_id) FROM cleaned_loans
UNION ALL
SELECT 'loans_repayments', 9, count(*), count(*) - count(loan_id), count(DISTINCT loan_id)
FROM cleaned_repayments
UNION ALL
SELECT 'loans_defaulters_delinq', 4, count(*), count(*) - count(member_id),
    count(DISTINCT member_id)
FROM delinquencies
UNION ALL
SELECT 'loans_defaulters_detail_rec_enq', 4, count(*), count(*) - count(member_id),
    count(DISTINCT member_id)
FROM record_details
