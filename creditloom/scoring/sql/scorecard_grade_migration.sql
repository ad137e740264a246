-- uses: rated_book
SELECT proposed.scorecard, coalesce(standard.loan_final_grade, 'none') AS from_grade,
    coalesce(proposed.loan_final_grade, 'none') AS to_grade, count(*) AS loans,
    avg(proposed.loan_score - standard.loan_score) AS mean_score_change
FROM rated_book AS standard
JOIN rated_book AS proposed USING (fact_no)
WHERE standard.scorecard IS NULL AND proposed.scorecard IS NOT NULL
    AND standard.has_delinquency_history
GROUP BY ALL
