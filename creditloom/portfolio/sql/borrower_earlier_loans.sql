SELECT loan_id, member_id, issue_month, count(*) OVER earlier AS earlier_loans,
    coalesce(sum(funded_amnt) OVER earlier, 0)::DECIMAL(28, 2) AS earlier_funded,
    date_diff('month', max(issue_month) OVER earlier, issue_month)::INT AS months_since_previous
FROM (SELECT *, try_strptime(issue_d, '%b-%Y')::DATE AS issue_month FROM raw_loans)
WHERE issue_month IS NOT NULL AND regexp_full_match(issue_d, '[A-Z][a-z]{2}-[1-9][0-9]{3}')
WINDOW earlier AS (PARTITION BY member_id ORDER BY issue_month
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
