-- uses: distinct_updates
SELECT update_id, loan_id, updated_at, lag(status) OVER history AS from_status, status AS to_status
FROM (
    SELECT *, list_position(['fully paid', 'current', 'in grace period', 'late (16-30 days)',
        'late (31-120 days)', 'default', 'charged off'], status) AS severity
    FROM distinct_updates
)
WHERE NOT is_deleted AND loan_id IS NOT NULL AND severity IS NOT NULL
WINDOW history AS (PARTITION BY loan_id ORDER BY updated_at, update_id)
QUALIFY severity > lag(severity) OVER history
