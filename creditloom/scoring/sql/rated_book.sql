-- The book's facts with their ten points, scores and grade under the standard scorecard, whose
-- name is null, and under each row of the scorecards table.
-- uses: book_facts
WITH cards AS (
    SELECT * FROM scorecards
    UNION ALL SELECT NULL, 0, 100, 250, 500, 650, 800, 750, 1000, 1500, 2000, 2500, 0.20, 0.45, 0.35
),
points AS (
    SELECT *,
        CASE WHEN 2 * last_payment_amount < monthly_installment THEN very_bad_pts
            WHEN last_payment_amount < monthly_installment THEN very_bad_pts
            WHEN last_payment_amount = monthly_installment THEN good_pts
            WHEN 2 * last_payment_amount <= 3 * monthly_installment THEN very_good_pts
            ELSE excellent_pts END AS last_payment_pts,
        CASE WHEN 2 * total_payment_received >= amount_to_repay THEN very_good_pts
            WHEN total_payment_received > 0 THEN good_pts END AS total_payment_pts,
        [excellent_pts, bad_pts, bad_pts, very_bad_pts, very_bad_pts, very_bad_pts] AS up_to_five,
        if(delinq_2yrs > 5, cutoff_e, up_to_five[greatest(delinq_2yrs::BIGINT + 1, 0)])
            AS delinq_pts,
        up_to_five[greatest(least(pub_rec, 5) + 1, 0)] AS public_records_pts,
        up_to_five[greatest(least(pub_rec_bankruptcies, 5) + 1, 0)] AS public_bankruptcies_pts,
        if(inq_last_6mths > 5, unacceptable_pts,
            up_to_five[greatest(inq_last_6mths::BIGINT + 1, 0)])
            AS enq_pts,
        CASE WHEN loan_status ILIKE '%fully paid%' THEN excellent_pts
            WHEN loan_status ILIKE '%current%' THEN good_pts
            WHEN loan_status ILIKE '%in grace period%' THEN bad_pts
            WHEN regexp_matches(lower(loan_status), 'late \((16-30|31-120) days\)')
                THEN very_bad_pts
            ELSE unacceptable_pts END AS loan_status_pts,
        MAP {'own': excellent_pts, 'rent': good_pts, 'mortgage': bad_pts, 'any': very_bad_pts}[
            regexp_extract(lower(coalesce(home_ownership, 'any')), '(own|rent|mortgage|any)$')]
            AS home_pts,
        [unacceptable_pts, very_bad_pts, bad_pts, good_pts, very_good_pts, excellent_pts] AS levels,
        levels[coalesce(7 - list_position([10 * funded_amount <= tenths * total_high_credit_limit
            FOR tenths IN [1, 2, 3, 5, 7]], true), 1)] AS credit_limit_pts,
        CASE WHEN grade IN ('F', 'G') THEN unacceptable_pts
            WHEN regexp_full_match(sub_grade, '[A-E][1-5]') AND sub_grade[1] = grade
            THEN levels[1 + strpos('EDCBA', grade)] * (1.05 - 0.05 * sub_grade[2]::INT) END
                AS grade_pts
    FROM (SELECT *, row_number() OVER () AS fact_no FROM book_facts), cards
)
SELECT *,
    (payment_weight * (last_payment_pts + total_payment_pts))::DECIMAL(18, 4)
        AS payment_history_pts,
    (default_weight * (delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts))
        ::DECIMAL(18, 4) AS defaulters_history_pts,
    (financial_weight * (loan_status_pts + home_pts + credit_limit_pts + grade_pts))
        ::DECIMAL(18, 4) AS financial_health_pts,
    (payment_history_pts + defaulters_history_pts + financial_health_pts)::DECIMAL(18, 4)
        AS loan_score,
    CASE WHEN loan_score > cutoff_a THEN 'A' WHEN loan_score > cutoff_b THEN 'B'
        WHEN loan_score > cutoff_c THEN 'C' WHEN loan_score > cutoff_d THEN 'D'
        WHEN loan_score > cutoff_e THEN 'E'
            WHEN loan_score IS NOT NULL THEN 'F' END AS loan_final_grade
FROM points
