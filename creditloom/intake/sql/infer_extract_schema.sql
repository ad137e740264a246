-- uses: delivered_fields
SELECT header.file_name, header.position::INT AS column_no, header.field AS column_name,
    CASE
        WHEN count(cell.field) = 0 THEN 'string'
        WHEN NOT bool_and(regexp_full_match(cell.field, '-?[0-9]+(\.[0-9]+)?')) THEN 'string'
        WHEN bool_or(contains(cell.field, '.')) THEN 'double'
        WHEN bool_and(TRY_CAST(cell.field AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(TRY_CAST(cell.field AS BIGINT) IS NOT NULL) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(cell.field) AS filled
FROM delivered_fields AS header
LEFT JOIN (SELECT * FROM delivered_fields WHERE line_no <> 1 AND field <> '') AS cell
    USING (file_name, field_count, position)
WHERE header.line_no = 1
GROUP BY header.file_name, header.position, header.field
