-- Cleaned repayments, without their ingest time.
-- uses: tidy_repayments
SELECT loan_id, total_rec_prncp AS total_principal_received,
    total_rec_int AS total_interest_received,
    total_rec_late_fee AS total_late_fee_received,
    repaired::DECIMAL(18, 2) AS total_payment_received,
    last_pymnt_amnt AS last_payment_amount,
    CASE WHEN TRY_CAST(last_pymnt_d AS DOUBLE) = 0 THEN NULL
        ELSE last_pymnt_d END AS last_payment_date,
    CASE WHEN TRY_CAST(next_pymnt_d AS DOUBLE) = 0 THEN NULL
        ELSE next_pymnt_d END AS next_payment_date
FROM tidy_repayments
WHERE first_missing IS NULL AND repaired <> 0
