-- uses: cleaned_customers, cleaned_loans, cleaned_repayments, clean_defaulters
SELECT *, rows_in - rows_out AS rows_dropped
FROM (VALUES
    ('customers', 'distinct', (SELECT count(*) FROM raw_customers),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM tidy_customers))),
    ('customers', 'income', (SELECT count(*) FROM (SELECT DISTINCT * FROM tidy_customers)),
        (SELECT count(*) FROM cleaned_customers)),
    ('loans', 'complete', (SELECT count(*) FROM raw_loans), (SELECT count(*) FROM cleaned_loans)),
    ('repayments', 'complete', (SELECT count(*) FROM raw_repayments),
        (SELECT count(*) FROM tidy_repayments WHERE first_missing IS NULL)),
    ('repayments', 'paid', (SELECT count(*) FROM tidy_repayments WHERE first_missing IS NULL),
        (SELECT count(*) FROM cleaned_repayments)),
    ('defaulters', 'delinquencies', (SELECT count(*) FROM raw_defaulters),
        (SELECT count(*) FROM delinquencies)),
    ('defaulters', 'record_members', (SELECT count(*) FROM raw_defaulters),
        (SELECT count(*) FROM flagged_record_details)),
    ('defaulters', 'record_details', (SELECT count(*) FROM raw_defaulters),
        (SELECT count(*) FROM record_details))
) AS steps(dataset, step, rows_in, rows_out)
