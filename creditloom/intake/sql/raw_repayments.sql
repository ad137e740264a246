-- The extract's repayments. Used ahead of other definitions, this stands in for the input table.
-- uses: tidy_extract
SELECT id AS loan_id, total_rec_prncp, total_rec_int, total_rec_late_fee, total_pymnt,
    last_pymnt_amnt, last_pymnt_d, next_pymnt_d
FROM tidy_extract
