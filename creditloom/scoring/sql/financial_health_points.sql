-- uses: rated_book
SELECT member_id, last_payment_pts, total_payment_pts, delinq_pts, public_records_pts,
    public_bankruptcies_pts, enq_pts, loan_status_pts, home_pts, credit_limit_pts,
    grade_pts::DECIMAL(10, 4) AS grade_pts
FROM rated_book
WHERE scorecard IS NULL AND has_delinquency_history
