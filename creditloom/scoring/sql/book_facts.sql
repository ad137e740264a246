-- What the rules need, for each combination of rows that the book scores, with clean borrowers.
-- uses: cleaned_loans, cleaned_repayments, bad_members
SELECT member_id, last_payment_amount, repaid.monthly_installment, total_payment_received,
    repaid.funded_amount AS amount_to_repay, delinq_2yrs IS NOT NULL AS has_delinquency_history,
    coalesce(delinq_2yrs, 0) AS delinq_2yrs, pub_rec, pub_rec_bankruptcies, inq_last_6mths,
    held.loan_status, home_ownership, held.funded_amount, total_high_credit_limit, grade, sub_grade
FROM (SELECT * FROM cleaned_loans ANTI JOIN bad_members USING (member_id)) AS repaid
JOIN cleaned_repayments USING (loan_id)
JOIN (SELECT * FROM record_details ANTI JOIN bad_members USING (member_id)) USING (member_id)
JOIN (SELECT * FROM cleaned_customers ANTI JOIN bad_members USING (member_id)) USING (member_id)
JOIN cleaned_loans AS held USING (member_id)
LEFT JOIN delinquencies USING (member_id)
