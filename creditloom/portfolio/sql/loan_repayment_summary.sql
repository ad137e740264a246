-- uses: cleaned_loans, cleaned_repayments
SELECT loan_id, member_id,
    greatest(funded_amount - total_principal_received, 0)::DECIMAL(19, 2) AS outstanding_principal,
    total_payment_received / nullif(funded_amount, 0) AS paid_share,
    CASE WHEN age + loan_term_years IS NOT NULL
        THEN least(greatest(age, 0), 12 * loan_term_years)::INT END AS installments_due,
    CASE WHEN outstanding_principal = 0 THEN 0 WHEN installments_due IS NOT NULL
        THEN greatest(installments_due * monthly_installment - total_payment_received, 0)
    END::DECIMAL(28, 2) AS arrears
FROM (
    SELECT *, CASE WHEN regexp_full_match(issue_date, '[A-Z][a-z]{2}-[1-9][0-9]{3}')
        THEN date_diff('month', try_strptime(issue_date, '%b-%Y'), DATE '2023-12-01') END AS age
    FROM cleaned_loans
)
JOIN cleaned_repayments USING (loan_id)
