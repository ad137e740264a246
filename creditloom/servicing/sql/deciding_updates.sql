-- Each loan's latest update.
SELECT * FROM repayment_updates
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC, update_id DESC) = 1
