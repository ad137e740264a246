-- uses: tidy_repayments
SELECT loan_id, total_rec_prncp AS total_principal_received,
    total_rec_int AS total_interest_received,
    total_rec_late_fee AS total_late_fee_received, total_pymnt AS total_payment_received,
    last_pymnt_amnt AS last_payment_amount, last_pymnt_d AS last_payment_date,
    next_pymnt_d AS next_payment_date, repaired::DECIMAL(20, 2) AS repaired_total
FROM tidy_repayments
WHERE first_missing IS NULL AND total_pymnt = 0 AND total_rec_prncp <> 0
