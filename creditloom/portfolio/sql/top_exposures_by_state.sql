-- uses: keyed_extract
WITH members AS (
    SELECT addr_state, member_id, count(*) AS loans,
        sum(funded_amnt - total_rec_prncp)::DECIMAL(28, 2) AS outstanding
    FROM keyed_extract
    WHERE funded_amnt > total_rec_prncp AND addr_state IS NOT NULL
        AND NOT regexp_matches(lower(coalesce(loan_status, '')), 'fully paid|charged off')
    GROUP BY ALL
)
SELECT addr_state,
    (row_number() OVER (PARTITION BY addr_state ORDER BY outstanding DESC, member_id))::INT
        AS exposure_rank,
    member_id, loans, outstanding,
    outstanding / sum(outstanding) OVER (PARTITION BY addr_state) AS state_share
FROM members
QUALIFY exposure_rank <= 10
