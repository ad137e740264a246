-- uses: keyed_extract
SELECT member_id,
    count(DISTINCT (emp_title, emp_length, home_ownership, annual_inc, zip_code, addr_state, grade,
        sub_grade, verification_status)) AS profiles,
    count(*) AS total_count
FROM keyed_extract
GROUP BY member_id
HAVING profiles > 1
