-- uses: cleaned_loans, cleaned_repayments, bad_members
SELECT *
FROM cleaned_loans
LEFT JOIN cleaned_repayments USING (loan_id)
LEFT JOIN (SELECT * FROM cleaned_customers ANTI JOIN bad_members USING (member_id))
    USING (member_id)
LEFT JOIN (SELECT * FROM delinquencies ANTI JOIN bad_members USING (member_id)) USING (member_id)
LEFT JOIN (SELECT * FROM record_details ANTI JOIN bad_members USING (member_id)) USING (member_id)
