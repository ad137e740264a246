-- The different customer rows that have an income, with their employment length parsed.
-- uses: tidy_customers
SELECT DISTINCT *, TRY_CAST(regexp_replace(emp_length, '[^0-9]', '', 'g') AS INT) AS parsed_years
FROM tidy_customers
WHERE annual_inc IS NOT NULL
