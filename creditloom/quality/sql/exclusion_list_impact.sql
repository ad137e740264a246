SELECT list_name, count(DISTINCT member_id) AS listed_members,
    count(*) - count(member_id) AS null_entries,
    (SELECT count(*) FROM raw_loans WHERE member_id IN
        (SELECT member_id FROM exclusion_lists WHERE list_name = list.list_name)) AS excluded_loans,
    (SELECT count(*) FROM raw_loans WHERE member_id NOT IN
        (SELECT member_id FROM exclusion_lists
        WHERE list_name = list.list_name AND member_id IS NOT NULL)) AS kept_loans,
    (SELECT count(*) FROM raw_loans WHERE member_id NOT IN
        (SELECT member_id FROM exclusion_lists WHERE list_name = list.list_name))
            AS kept_loans_strict
FROM exclusion_lists AS list
GROUP BY list_name
