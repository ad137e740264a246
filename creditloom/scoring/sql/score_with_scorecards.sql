-- uses: rated_book
SELECT scorecard, member_id, payment_history_pts, defaulters_history_pts, financial_health_pts,
    loan_score, loan_final_grade
FROM rated_book
WHERE scorecard IS NOT NULL AND has_delinquency_history
