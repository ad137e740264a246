-- uses: raw_customers, raw_loans, raw_repayments, raw_defaulters
SELECT entity, member_id, loan_id, * EXCLUDE (entity, member_id, loan_id)
FROM (
    SELECT 'customers' AS entity, * FROM raw_customers
    UNION ALL BY NAME SELECT 'loans' AS entity, * FROM raw_loans
    UNION ALL BY NAME SELECT 'repayments' AS entity, * FROM raw_repayments
    UNION ALL BY NAME SELECT 'defaulters' AS entity, * FROM raw_defaulters
)
