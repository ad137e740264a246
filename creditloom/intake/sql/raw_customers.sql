-- The extract's customers. Used ahead of other definitions, this stands in for the input table.
-- uses: tidy_extract
SELECT member_id, emp_title, emp_length, home_ownership, annual_inc, addr_state, zip_code,
    'USA' AS country, grade, sub_grade, verification_status, tot_hi_cred_lim, application_type,
    annual_inc_joint, verification_status_joint
FROM tidy_extract
