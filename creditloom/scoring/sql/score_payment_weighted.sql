-- uses: financial_health_points
SELECT member_id,
    (0.5 * (last_payment_pts + total_payment_pts))::DECIMAL(10, 4) AS payment_history_pts,
    (0.2 * (delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts))::DECIMAL(10, 4)
        AS defaulters_history_pts,
    (0.3 * (loan_status_pts + home_pts + credit_limit_pts + grade_pts))::DECIMAL(10, 4)
        AS financial_health_pts,
    (payment_history_pts + defaulters_history_pts + financial_health_pts)::DECIMAL(10, 4)
        AS loan_score,
    CASE WHEN loan_score > 2000 THEN 'B' WHEN loan_score > 1500 THEN 'C'
        WHEN loan_score > 1000 THEN 'D'
        WHEN loan_score > 750 THEN 'E' WHEN loan_score IS NOT NULL THEN 'F' END AS loan_final_grade
FROM financial_health_points
