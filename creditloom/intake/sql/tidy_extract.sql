-- The keyed extract without outer spaces or empty text.
-- uses: keyed_extract
SELECT member_id, issue_month, loan_amnt, funded_amnt, int_rate, installment, annual_inc,
    annual_inc_joint, tot_hi_cred_lim, delinq_2yrs, delinq_amnt, pub_rec, pub_rec_bankruptcies,
    inq_last_6mths, mths_since_last_delinq, mths_since_last_record, total_pymnt, total_rec_prncp,
    total_rec_int, total_rec_late_fee, last_pymnt_amnt,
    nullif(trim(COLUMNS(['id', 'term', 'grade', 'sub_grade', 'emp_title', 'emp_length',
        'home_ownership', 'verification_status', 'issue_d', 'loan_status', 'purpose', 'title',
        'zip_code', 'addr_state', 'last_pymnt_d', 'next_pymnt_d', 'application_type',
        'verification_status_joint']), ' '), '')
FROM keyed_extract
