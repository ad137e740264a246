-- Each update once, with its status lower-cased and tidied.
SELECT DISTINCT *, nullif(lower(trim(loan_status, ' ')), '') AS status FROM repayment_updates
