-- uses: rated_extract
WITH finished AS (
    SELECT outcome, loan_score - payment_history_pts - 0.35 * loan_status_pts AS score
    FROM rated_extract
    WHERE loan_score IS NOT NULL AND outcome IS NOT NULL
)
SELECT min_score, count(*) AS approved, count(*) / (SELECT count(*) FROM finished) AS approval_rate,
    sum(outcome)::BIGINT AS charged_off, avg(outcome) AS charge_off_rate
FROM (SELECT DISTINCT (floor(score / 50) * 50)::INT AS min_score FROM finished)
JOIN finished ON score >= min_score
GROUP BY min_score
