-- uses: score_including_clean_borrowers
SELECT * EXCLUDE has_delinquency_history
FROM score_including_clean_borrowers
WHERE has_delinquency_history
