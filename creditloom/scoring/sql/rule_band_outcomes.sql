-- uses: rated_extract
SELECT rule, points::DECIMAL(10, 4) AS points, count(*) AS loans, count(outcome) AS finished_loans,
    avg(outcome) AS charge_off_rate
FROM rated_extract
UNPIVOT INCLUDE NULLS (points FOR rule IN (last_payment_pts, total_payment_pts, delinq_pts,
    public_records_pts, public_bankruptcies_pts, enq_pts, loan_status_pts, home_pts,
    credit_limit_pts, grade_pts))
GROUP BY ALL
