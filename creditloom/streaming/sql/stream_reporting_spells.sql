-- uses: distinct_updates
WITH gaps AS (
    SELECT *, updated_at > lag(updated_at) OVER (PARTITION BY loan_id ORDER BY updated_at)
        + INTERVAL 1080 HOUR AS lapsed
    FROM distinct_updates
    WHERE loan_id IS NOT NULL
)
SELECT loan_id, min(updated_at) AS first_update_at, max(updated_at) AS last_update_at,
    count(*) AS updates
FROM (
    SELECT *, count(*) FILTER (lapsed) OVER (PARTITION BY loan_id ORDER BY updated_at) AS spell
    FROM gaps
)
GROUP BY loan_id, spell
