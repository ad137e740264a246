-- uses: cleaned_loans
SELECT list_name, loan_id, member_id, funded_amount
FROM (SELECT DISTINCT list_name FROM exclusion_lists) AS list, cleaned_loans
WHERE member_id NOT IN (SELECT member_id FROM exclusion_lists WHERE list_name = list.list_name)
