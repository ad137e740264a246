-- uses: distinct_updates
WITH states AS (
    SELECT loan_id, update_id, updated_at, if(is_deleted, 'deleted', status) AS state
    FROM distinct_updates
    WHERE loan_id IS NOT NULL AND state IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at, update_id) AS n,
        n - row_number() OVER (PARTITION BY loan_id, state ORDER BY updated_at, update_id) AS run
    FROM states
)
SELECT loan_id, row_number() OVER runs AS period_no, state AS status, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER runs AS valid_to, valid_to IS NULL AS is_current, count(*) AS updates
FROM numbered
GROUP BY loan_id, state, run
WINDOW runs AS (PARTITION BY loan_id ORDER BY min(n))
