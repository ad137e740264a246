-- uses: distinct_updates
WITH months AS (
    SELECT loan_id, date_trunc('month', make_timestamp(epoch_us(updated_at)))::DATE AS month,
        arg_max(status, (updated_at, update_id)) AS status
    FROM distinct_updates
    WHERE NOT is_deleted AND status IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.month AS from_month, earlier.status AS from_status, later.status AS to_status,
    count(*) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.month, earlier.status) AS roll_rate
FROM months AS earlier
JOIN months AS later
    ON later.loan_id = earlier.loan_id AND later.month = earlier.month + INTERVAL 1 MONTH
GROUP BY earlier.month, earlier.status, later.status
