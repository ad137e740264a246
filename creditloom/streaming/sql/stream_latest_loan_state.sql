-- uses: deciding_updates
SELECT loan_id, * EXCLUDE (loan_id, is_deleted, received_at) FROM deciding_updates
WHERE NOT is_deleted
