-- Cleaned customers, without their ingest time.
-- uses: surviving_customers
SELECT member_id, emp_title,
    coalesce(parsed_years, floor(avg(parsed_years) OVER ()))::INT AS emp_length,
    home_ownership, annual_inc AS annual_income,
    CASE WHEN length(addr_state) > 2 THEN 'NA' ELSE addr_state END AS address_state,
    zip_code AS address_zipcode, country AS address_country, grade, sub_grade, verification_status,
    tot_hi_cred_lim AS total_high_credit_limit, application_type,
    annual_inc_joint AS joint_annual_income, verification_status_joint
FROM surviving_customers
