-- Cleaned loans, without their ingest time.
-- uses: tidy_loans
SELECT loan_id, member_id, loan_amnt AS loan_amount, funded_amnt AS funded_amount,
    TRY_CAST(regexp_replace(term, '[^0-9]', '', 'g') AS INT) // 12 AS loan_term_years,
    int_rate AS interest_rate, installment AS monthly_installment, issue_d AS issue_date,
    loan_status,
    CASE WHEN purpose IN ('debt_consolidation', 'credit_card', 'home_improvement', 'other',
        'major_purchase', 'medical', 'small_business', 'car', 'vacation', 'moving', 'house',
        'wedding', 'renewable_energy', 'educational') THEN purpose ELSE 'Other' END AS loan_purpose,
    title AS loan_title
FROM tidy_loans
WHERE first_missing IS NULL
