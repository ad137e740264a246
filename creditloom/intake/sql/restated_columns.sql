-- uses: merge_extract_files
WITH old_cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM loan_extract)
    UNPIVOT INCLUDE NULLS (old FOR column_name IN (COLUMNS(* EXCLUDE id)))
),
new_cells AS (
    FROM (
        SELECT id, COLUMNS(* EXCLUDE (id, merge_action, source_file))::VARCHAR
        FROM merge_extract_files
        WHERE merge_action = 'replaced'
    )
    UNPIVOT INCLUDE NULLS (new FOR column_name IN (COLUMNS(* EXCLUDE id)))
)
SELECT column_name, count(id) AS restated_rows,
    count(*) FILTER (CASE WHEN column_type = 'DOUBLE' THEN old::DOUBLE <> new::DOUBLE
        ELSE old <> new END) AS changed,
    count(new) FILTER (old IS NULL) AS filled, count(old) FILTER (new IS NULL) AS cleared
FROM (DESCRIBE loan_extract)
LEFT JOIN (old_cells JOIN new_cells USING (id, column_name)) USING (column_name)
WHERE column_name <> 'id'
GROUP BY column_name
