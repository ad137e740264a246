-- uses: consolidated_loan_view
SELECT grouping(address_state, grade, loan_purpose)::INT AS rolled_up, address_state, grade,
    loan_purpose, count(*) AS loans, count(DISTINCT member_id) AS borrowers,
    sum(funded_amount)::DECIMAL(28, 2) AS funded_total,
    coalesce(sum(total_payment_received), 0)::DECIMAL(28, 2) AS received_total,
    sum(interest_rate * funded_amount) / nullif(sum(funded_amount), 0) AS weighted_rate
FROM consolidated_loan_view
GROUP BY CUBE (address_state, grade, loan_purpose)
HAVING count(*) > 0
