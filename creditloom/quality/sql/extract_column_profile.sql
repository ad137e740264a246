WITH cells AS (
    SELECT column_name, cell.kind = 'VARCHAR' AS is_text,
        CASE WHEN is_text OR NOT contains(cell.text, 'nan') THEN cell.text END AS text,
        CASE WHEN NOT is_text THEN text::DOUBLE END AS number
    FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM loan_extract)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(is_text) - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count,
    count(DISTINCT text) FILTER (is_text) + count(DISTINCT number) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value,
    (max(length(text)) FILTER (is_text))::INT AS max_length
FROM (SELECT column_name FROM (DESCRIBE loan_extract)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
