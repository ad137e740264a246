-- uses: read_extract_files
WITH winners AS (
    SELECT * FROM read_extract_files
    WHERE problem IS NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS merge_action, NULL::VARCHAR AS source_file
FROM loan_extract ANTI JOIN winners USING (id)
UNION ALL
SELECT * EXCLUDE (file_name, line_no, problem),
    CASE WHEN id IN (SELECT id FROM loan_extract) THEN 'replaced' ELSE 'inserted' END, file_name
FROM winners
