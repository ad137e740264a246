-- Nulls sort last in both directions.
-- uses: cleaned_customers
SELECT *, count(*) OVER (PARTITION BY member_id) AS source_rows
FROM cleaned_customers
WHERE member_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY member_id ORDER BY total_high_credit_limit DESC,
    emp_title, emp_length, home_ownership, annual_income, address_state, address_zipcode,
    address_country, grade, sub_grade, verification_status, application_type, joint_annual_income,
    verification_status_joint)
