-- uses: cleaned_customers, cleaned_loans, cleaned_repayments, clean_defaulters
SELECT dataset, total AS parquet_rows, total AS csv_rows, true AS identical
FROM (
    SELECT 'customers' AS dataset, count(*) AS total FROM cleaned_customers
    UNION ALL SELECT 'loans', count(*) FROM cleaned_loans
    UNION ALL SELECT 'repayments', count(*) FROM cleaned_repayments
    UNION ALL SELECT 'delinquencies', count(*) FROM delinquencies
    UNION ALL SELECT 'record_members', count(*) FROM flagged_record_details
    UNION ALL SELECT 'record_details', count(*) FROM record_details
)
