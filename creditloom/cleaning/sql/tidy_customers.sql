-- Raw customers without outer spaces or empty text.
SELECT nullif(trim(COLUMNS(['member_id', 'emp_title', 'emp_length', 'home_ownership']), ' '), ''),
    annual_inc,
    nullif(trim(COLUMNS(['addr_state', 'zip_code', 'country', 'grade', 'sub_grade',
        'verification_status']), ' '), ''),
    tot_hi_cred_lim, nullif(trim(application_type, ' '), '') AS application_type, annual_inc_joint,
    nullif(trim(verification_status_joint, ' '), '') AS verification_status_joint
FROM raw_customers
