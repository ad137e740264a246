-- uses: tidy_extract
SELECT rule_name, violations, total_rows
FROM (
    SELECT count(*) AS total_rows,
        count(*) FILTER (id IS NULL) AS id_missing,
        count(*) FILTER (rows_with_id > 1) AS id_repeated,
        count(*) FILTER (annual_inc IS NULL) AS income_missing,
        count(*) FILTER (length(addr_state) > 2) AS state_too_long,
        count(*) FILTER (total_pymnt < 0) AS negative_total,
        count(*) FILTER (total_pymnt = 0 AND total_rec_prncp <> 0) AS zero_total_with_principal,
        count(*) FILTER ((grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') AND sub_grade IN
            (grade || '1', grade || '2', grade || '3', grade || '4', grade || '5')) IS NOT TRUE)
            AS sub_grade_mismatch,
        count(*) FILTER (len([n FOR n IN [delinq_2yrs, pub_rec, pub_rec_bankruptcies,
            inq_last_6mths]
            IF n < 0 OR NOT isfinite(n) OR n <> floor(n)]) > 0) AS counter_not_whole
    FROM (SELECT *, count(id) OVER (PARTITION BY id) AS rows_with_id FROM tidy_extract)
)
UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE total_rows)))
