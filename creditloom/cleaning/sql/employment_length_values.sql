-- uses: surviving_customers
SELECT emp_length, count(*) AS total, parsed_years,
    coalesce(parsed_years, (SELECT floor(avg(parsed_years)) FROM surviving_customers))::INT
        AS filled_years
FROM surviving_customers
GROUP BY emp_length, parsed_years
