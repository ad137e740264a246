-- uses: read_extract_files
WITH files AS (
    SELECT file_name,
        arg_max(line, line_no)
            FILTER (regexp_full_match(line, 'TOTAL,[0-9]{1,18},-?[0-9]{1,18}\.[0-9]{2}')) AS trailer
    FROM extract_lines
    GROUP BY file_name
),
totals AS (
    SELECT file_name, count(line_no) AS records, count(problem) AS problem_records,
        coalesce(sum(funded_amnt), 0)::DECIMAL(28, 2) AS funded_total,
        string_split(trailer, ',')[2]::BIGINT AS stated_records,
        string_split(trailer, ',')[3]::DECIMAL(28, 2) AS stated_funded
    FROM files LEFT JOIN read_extract_files USING (file_name)
    GROUP BY file_name, trailer
)
SELECT *,
    CASE WHEN stated_records IS NULL THEN 'no_trailer'
        WHEN records = stated_records AND funded_total = stated_funded THEN 'balanced'
        ELSE 'unbalanced' END AS verdict
FROM totals
