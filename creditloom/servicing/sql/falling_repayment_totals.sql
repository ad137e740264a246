-- uses: distinct_updates
SELECT loan_id, updated_at, update_id, total_pymnt,
    lag(update_id) OVER history AS previous_update_id,
    lag(total_pymnt) OVER history AS previous_total
FROM distinct_updates
WHERE NOT is_deleted AND loan_id IS NOT NULL AND total_pymnt IS NOT NULL
WINDOW history AS (PARTITION BY loan_id ORDER BY updated_at, update_id)
QUALIFY total_pymnt < previous_total
