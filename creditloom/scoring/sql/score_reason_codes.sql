-- uses: rated_extract
SELECT loan_id, loan_score,
    costs[1][2] AS reason_1, (-costs[1][1])::DECIMAL(10, 4) AS loss_1,
    costs[2][2] AS reason_2, (-costs[2][1])::DECIMAL(10, 4) AS loss_2,
    costs[3][2] AS reason_3, (-costs[3][1])::DECIMAL(10, 4) AS loss_3
FROM (
    SELECT *, list_sort([cost FOR cost IN [
        (0.20 * (last_payment_pts - 800), 'last_payment_pts'),
        (0.20 * (total_payment_pts - 650), 'total_payment_pts'),
        (0.45 * (delinq_pts - 800), 'delinq_pts'),
        (0.45 * (public_records_pts - 800), 'public_records_pts'),
        (0.45 * (public_bankruptcies_pts - 800), 'public_bankruptcies_pts'),
        (0.45 * (enq_pts - 800), 'enq_pts'),
        (0.35 * (loan_status_pts - 800), 'loan_status_pts'),
        (0.35 * (home_pts - 800), 'home_pts'),
        (0.35 * (credit_limit_pts - 800), 'credit_limit_pts'),
        (0.35 * (grade_pts - 800), 'grade_pts')] IF cost[1] < 0]) AS costs
    FROM rated_extract
    WHERE loan_score IS NOT NULL
)
