-- uses: rated_book
SELECT member_id, COLUMNS('_history_pts|_health_pts|loan_score')::DECIMAL(10, 4), loan_final_grade,
    has_delinquency_history
FROM rated_book
WHERE scorecard IS NULL
