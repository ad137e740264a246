-- uses: keyed_extract
SELECT count(*) AS total_rows, count(DISTINCT member_id) AS distinct_members,
    count(DISTINCT member_id) FILTER (n > 1) AS repeated_members,
    total_rows - distinct_members AS surplus_rows, coalesce(max(n), 0) AS largest_count
FROM (SELECT member_id, count(*) OVER (PARTITION BY member_id) AS n FROM keyed_extract)
