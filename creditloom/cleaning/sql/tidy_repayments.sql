-- Raw repayments without outer spaces or empty text, each with its first missing amount and with
-- its total after repair.
SELECT nullif(trim(COLUMNS(['loan_id', 'last_pymnt_d', 'next_pymnt_d']), ' '), ''),
    total_rec_prncp, total_rec_int, total_rec_late_fee, total_pymnt, last_pymnt_amnt,
    CASE WHEN total_rec_prncp IS NULL THEN 'total_rec_prncp'
        WHEN total_rec_int IS NULL THEN 'total_rec_int'
        WHEN total_rec_late_fee IS NULL THEN 'total_rec_late_fee'
        WHEN total_pymnt IS NULL THEN 'total_pymnt'
        WHEN last_pymnt_amnt IS NULL THEN 'last_pymnt_amnt' END AS first_missing,
    CASE WHEN total_pymnt = 0 AND total_rec_prncp <> 0
        THEN total_rec_prncp + total_rec_int + total_rec_late_fee ELSE total_pymnt END AS repaired
FROM raw_repayments
