-- One row for each field of each header and record, with its quotes undone.
SELECT line_id, file_name, line_no, field_count, position,
    CASE WHEN starts_with(written, '"')
        THEN replace(regexp_extract(written, '^"((?:[^"]|"")*)', 1), '""', '"')
        ELSE written END AS field
FROM (
    SELECT *, len(parts) AS field_count, unnest(parts) AS written,
        generate_subscripts(parts, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS parts
        FROM extract_lines
        WHERE line_no = 1 OR (line <> '' AND NOT starts_with(line, 'TOTAL,'))
    )
)
