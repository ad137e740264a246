WITH keys AS (
    SELECT 'raw_loans' AS owner, 'loan_id' AS link, loan_id AS key FROM raw_loans
    UNION ALL SELECT 'raw_repayments', 'loan_id', loan_id FROM raw_repayments
    UNION ALL SELECT 'raw_loans', 'member_id', member_id FROM raw_loans
    UNION ALL SELECT 'raw_customers', 'member_id', member_id FROM raw_customers
    UNION ALL SELECT 'raw_defaulters', 'member_id', member_id FROM raw_defaulters
),
directions(from_table, to_table, link) AS (VALUES
    ('raw_loans', 'raw_repayments', 'loan_id'), ('raw_repayments', 'raw_loans', 'loan_id'),
    ('raw_loans', 'raw_customers', 'member_id'), ('raw_customers', 'raw_loans', 'member_id'),
    ('raw_loans', 'raw_defaulters', 'member_id'), ('raw_defaulters', 'raw_loans', 'member_id')
)
SELECT from_table, to_table, count(origin.owner) AS from_rows,
    count(origin.owner) - count(origin.key) AS null_keys,
    count(origin.key) - count(partners) AS orphan_rows,
    coalesce(sum(partners), 0)::BIGINT AS matched_pairs
FROM directions
LEFT JOIN keys AS origin ON origin.owner = from_table AND origin.link = directions.link
LEFT JOIN (SELECT *, count(*) AS partners FROM keys GROUP BY ALL) AS target
    ON target.owner = to_table AND target.link = directions.link AND target.key = origin.key
GROUP BY from_table, to_table
