-- uses: raw_customers, raw_loans, raw_repayments, raw_defaulters, loan_scores
SELECT * FROM loan_scores
