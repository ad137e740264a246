-- uses: keyed_extract
SELECT member_id, count(*) AS total_count,
    coalesce(sum(funded_amnt), 0)::DECIMAL(28, 2) AS funded_total
FROM keyed_extract
GROUP BY member_id
HAVING count(*) > 1
