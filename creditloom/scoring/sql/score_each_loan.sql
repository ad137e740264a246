-- uses: rated_extract
SELECT loan_id, member_id, payment_history_pts, defaulters_history_pts, financial_health_pts,
    loan_score, loan_final_grade
FROM rated_extract
