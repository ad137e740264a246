-- The extract's loans. Used ahead of other definitions, this stands in for the input table.
-- uses: tidy_extract
SELECT id AS loan_id, member_id, loan_amnt, funded_amnt, term, int_rate, installment, issue_d,
    loan_status, purpose, title
FROM tidy_extract
