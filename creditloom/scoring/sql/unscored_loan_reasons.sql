-- uses: tidy_loans, cleaned_repayments, bad_members
SELECT * FROM (
    SELECT loan_id, member_id,
        CASE WHEN first_missing IS NOT NULL THEN 'incomplete_loan'
            WHEN member_id IN (SELECT member_id FROM bad_members) THEN 'repeated_member'
            WHEN (loan_id IN (SELECT loan_id FROM cleaned_repayments)) IS NOT TRUE
                THEN 'no_repayment'
            WHEN (member_id IN (SELECT member_id FROM cleaned_customers)) IS NOT TRUE
                THEN 'no_customer'
            WHEN (member_id IN (SELECT member_id FROM record_details)) IS NOT TRUE
                THEN 'no_credit_history'
            WHEN (member_id IN (SELECT member_id FROM delinquencies)) IS NOT TRUE
                THEN 'no_delinquency'
        END AS reason
    FROM tidy_loans
)
WHERE reason IS NOT NULL
