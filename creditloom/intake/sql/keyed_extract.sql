-- The extract with each row's borrower key, and its issue month where that is readable.
SELECT *,
    sha256(concat_ws('||', emp_title, emp_length, home_ownership, annual_inc, zip_code, addr_state,
        grade, sub_grade, verification_status)) AS member_id,
    CASE WHEN regexp_full_match(issue_d, '[A-Z][a-z]{2}-[1-9][0-9]{3}')
        THEN try_strptime(issue_d, '%b-%Y')::DATE END AS issue_month
FROM loan_extract
