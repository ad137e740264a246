-- The usable extract rows with their ten points, scores and grade under the standard scorecard.
-- uses: tidy_extract
WITH usable AS (
    SELECT *,
        CASE WHEN total_pymnt = 0 AND total_rec_prncp <> 0
            THEN total_rec_prncp + total_rec_int + total_rec_late_fee
                ELSE total_pymnt END AS received,
        -- For each counter: 1 to 6 for a count of 0 to 5, 7 above that, and 0 if it is negative.
        [greatest(least(if(n BETWEEN -2147483648 AND 2147483647, trunc(n), 0), 6) + 1, 0)::INT
            FOR n IN [delinq_2yrs, pub_rec, pub_rec_bankruptcies, inq_last_6mths]] AS bands
    FROM tidy_extract
    WHERE COLUMNS(['annual_inc', 'loan_amnt', 'funded_amnt', 'term', 'int_rate', 'installment',
        'issue_d', 'loan_status', 'purpose', 'total_rec_prncp', 'total_rec_int',
        'total_rec_late_fee',
        'total_pymnt', 'last_pymnt_amnt']) IS NOT NULL
),
points AS (
    SELECT id AS loan_id, member_id, grade, issue_month,
        CASE WHEN loan_status ILIKE '%charged off%' THEN 1
            WHEN loan_status ILIKE '%fully paid%' THEN 0
            END AS outcome,
        CASE WHEN last_pymnt_amnt < greatest(installment, installment * 0.5) THEN 100
            WHEN last_pymnt_amnt = installment THEN 500
            WHEN 2 * last_pymnt_amnt <= 3 * installment THEN 650 ELSE 800 END AS last_payment_pts,
        CASE WHEN 2 * received >= funded_amnt THEN 650 WHEN received > 0 THEN 500 END
            AS total_payment_pts,
        [800, 250, 250, 100, 100, 100, 750][bands[1]] AS delinq_pts,
        [800, 250, 250, 100, 100, 100, 100][bands[2]] AS public_records_pts,
        [800, 250, 250, 100, 100, 100, 100][bands[3]] AS public_bankruptcies_pts,
        [800, 250, 250, 100, 100, 100, 0][bands[4]] AS enq_pts,
        CASE WHEN loan_status ILIKE '%fully paid%' THEN 800
            WHEN loan_status ILIKE '%current%' THEN 500
            WHEN loan_status ILIKE '%in grace period%' THEN 250
            WHEN regexp_matches(lower(loan_status), 'late \((16-30|31-120) days\)') THEN 100
            ELSE 0 END AS loan_status_pts,
        MAP {'own': 800, 'rent': 500, 'mortgage': 250, 'any': 100}[
            regexp_extract(lower(coalesce(home_ownership, 'any')), '(own|rent|mortgage|any)$')]
            AS home_pts,
        coalesce([800, 650, 500, 250,
            100][list_position([10 * funded_amnt <= tenths * tot_hi_cred_lim
            FOR tenths IN [1, 2, 3, 5, 7]], true)], 0) AS credit_limit_pts,
        CASE WHEN grade IN ('F', 'G') THEN 0
            WHEN regexp_full_match(sub_grade, '[A-E][1-5]') AND sub_grade[1] = grade
            THEN [800, 650, 500, 250,
                100][strpos('ABCDE', grade)] * (1.05 - 0.05 * sub_grade[2]::INT)
            END AS grade_pts
    FROM usable
    WHERE received <> 0
)
SELECT *,
    (0.20 * (last_payment_pts + total_payment_pts))::DECIMAL(10, 4) AS payment_history_pts,
    (0.45 * (delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts))::DECIMAL(10, 4)
        AS defaulters_history_pts,
    (0.35 * (loan_status_pts + home_pts + credit_limit_pts + grade_pts))::DECIMAL(10, 4)
        AS financial_health_pts,
    (payment_history_pts + defaulters_history_pts + financial_health_pts)::DECIMAL(10, 4)
        AS loan_score,
    CASE WHEN loan_score > 2500 THEN 'A' WHEN loan_score > 2000 THEN 'B'
        WHEN loan_score > 1500 THEN 'C'
        WHEN loan_score > 1000 THEN 'D' WHEN loan_score > 750 THEN 'E'
        WHEN loan_score IS NOT NULL THEN 'F' END AS loan_final_grade
FROM points
