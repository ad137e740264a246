SELECT delinq_2yrs, count(*) AS total,
    row_number() OVER (ORDER BY count(*) DESC, delinq_2yrs NULLS FIRST) AS sort_no
FROM raw_defaulters
GROUP BY delinq_2yrs
