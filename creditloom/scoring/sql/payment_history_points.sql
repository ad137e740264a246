-- uses: cleaned_loans, cleaned_repayments, bad_members
SELECT member_id,
    CASE WHEN last_payment_amount < greatest(monthly_installment, monthly_installment * 0.5)
        THEN 100
        WHEN last_payment_amount = monthly_installment THEN 500
        WHEN 2 * last_payment_amount <= 3 * monthly_installment THEN 650
        ELSE 800 END AS last_payment_pts,
    CASE WHEN 2 * total_payment_received >= funded_amount THEN 650
        WHEN total_payment_received > 0 THEN 500 END AS total_payment_pts
FROM cleaned_loans
JOIN cleaned_repayments USING (loan_id)
ANTI JOIN bad_members USING (member_id)
