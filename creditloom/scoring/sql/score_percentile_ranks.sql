-- uses: score_each_loan
SELECT loan_id, loan_score, rank() OVER (ORDER BY loan_score DESC) AS score_rank,
    cume_dist() OVER (ORDER BY loan_score) AS percentile,
    (1 + 10 * (score_rank - 1) // count(*) OVER ())::INT AS decile
FROM score_each_loan
WHERE loan_score IS NOT NULL
