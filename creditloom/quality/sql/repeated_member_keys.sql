-- uses: keyed_extract
SELECT member_id, count(*) AS total_count,
    row_number() OVER (ORDER BY count(*) DESC, member_id) AS sort_no
FROM keyed_extract
GROUP BY member_id
HAVING count(*) > 1
