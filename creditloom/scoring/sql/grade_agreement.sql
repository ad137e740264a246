-- uses: rated_extract
SELECT coalesce(grade, 'missing') AS lender_grade, count(*) AS loans,
    count(*) FILTER (loan_final_grade = 'A') AS final_a,
    count(*) FILTER (loan_final_grade = 'B') AS final_b,
    count(*) FILTER (loan_final_grade = 'C') AS final_c,
    count(*) FILTER (loan_final_grade = 'D') AS final_d,
    count(*) FILTER (loan_final_grade = 'E') AS final_e,
    count(*) FILTER (loan_final_grade = 'F') AS final_f,
    count(*) FILTER (loan_final_grade IS NULL) AS ungraded, avg(loan_score) AS mean_score
FROM rated_extract
GROUP BY lender_grade
