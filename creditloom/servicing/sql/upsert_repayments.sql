-- uses: deciding_updates
SELECT *, NULL::BIGINT AS update_id FROM raw_repayments ANTI JOIN deciding_updates USING (loan_id)
UNION ALL BY NAME
SELECT * EXCLUDE (is_deleted, loan_status, updated_at, received_at)
FROM deciding_updates
WHERE NOT is_deleted
