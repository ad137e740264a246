-- uses: cleaned_customers, delinquencies, record_details
SELECT member_id, coalesce(c.n, 0) AS customer_rows, coalesce(d.n, 0) AS delinquency_rows,
    coalesce(r.n, 0) AS detail_rows
FROM (SELECT member_id, count(*) AS n FROM cleaned_customers GROUP BY ALL) AS c
FULL JOIN (SELECT member_id, count(*) AS n FROM delinquencies GROUP BY ALL) AS d USING (member_id)
FULL JOIN (SELECT member_id, count(*) AS n FROM record_details GROUP BY ALL) AS r USING (member_id)
WHERE member_id IS NOT NULL AND (c.n > 1 OR d.n > 1 OR r.n > 1)
