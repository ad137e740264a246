-- uses: distinct_updates
SELECT update_id, nullif(trim(loan_id, ' '), '') AS loan_id,
    total_rec_prncp AS total_principal_received, total_rec_int AS total_interest_received,
    total_rec_late_fee AS total_late_fee_received,
    if(total_pymnt = 0 AND total_rec_prncp <> 0,
        total_rec_prncp + total_rec_int + total_rec_late_fee,
        total_pymnt)::DECIMAL(18, 2) AS total_payment_received,
    last_pymnt_amnt AS last_payment_amount,
    if(TRY_CAST(last_pymnt_d AS DOUBLE) = 0, NULL, nullif(trim(last_pymnt_d, ' '), ''))
        AS last_payment_date,
    if(TRY_CAST(next_pymnt_d AS DOUBLE) = 0, NULL, nullif(trim(next_pymnt_d, ' '), ''))
        AS next_payment_date,
    updated_at
FROM distinct_updates
WHERE NOT is_deleted AND total_payment_received <> 0
    AND COLUMNS('^total_(rec|pymnt)|last_pymnt_amnt') IS NOT NULL
