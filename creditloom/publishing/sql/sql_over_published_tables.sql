-- uses: cleaned_loans, bad_members
SELECT address_state, loan_purpose, count(*) AS loans, count(DISTINCT member_id) AS borrowers,
    sum(funded_amount)::DECIMAL(28, 2) AS funded_total, avg(interest_rate) AS mean_interest_rate
FROM cleaned_loans
JOIN (SELECT * FROM cleaned_customers ANTI JOIN bad_members USING (member_id)) USING (member_id)
GROUP BY ALL
