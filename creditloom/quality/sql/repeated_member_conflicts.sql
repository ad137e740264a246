-- uses: tidy_customers
SELECT member_id, count(*) AS total_count, count(DISTINCT customer) AS distinct_rows,
    concat_ws(',',
        CASE WHEN count(DISTINCT [emp_title]) > 1 THEN 'emp_title' END,
        CASE WHEN count(DISTINCT [emp_length]) > 1 THEN 'emp_length' END,
        CASE WHEN count(DISTINCT [home_ownership]) > 1 THEN 'home_ownership' END,
        CASE WHEN count(DISTINCT [annual_inc]) > 1 THEN 'annual_inc' END,
        CASE WHEN count(DISTINCT [addr_state]) > 1 THEN 'addr_state' END,
        CASE WHEN count(DISTINCT [zip_code]) > 1 THEN 'zip_code' END,
        CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END,
        CASE WHEN count(DISTINCT [grade]) > 1 THEN 'grade' END,
        CASE WHEN count(DISTINCT [sub_grade]) > 1 THEN 'sub_grade' END,
        CASE WHEN count(DISTINCT [verification_status]) > 1 THEN 'verification_status' END,
        CASE WHEN count(DISTINCT [tot_hi_cred_lim]) > 1 THEN 'tot_hi_cred_lim' END,
        CASE WHEN count(DISTINCT [application_type]) > 1 THEN 'application_type' END,
        CASE WHEN count(DISTINCT [annual_inc_joint]) > 1 THEN 'annual_inc_joint' END,
        CASE WHEN count(DISTINCT [verification_status_joint]) > 1
            THEN 'verification_status_joint' END
    ) AS differing_columns
FROM tidy_customers AS customer
WHERE member_id IS NOT NULL
GROUP BY member_id
HAVING count(*) > 1
