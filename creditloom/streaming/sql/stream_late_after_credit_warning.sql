SELECT DISTINCT update_id, report_id, loan_id, member_id, loan_status, updated_at, reported_at
FROM repayment_updates
JOIN (SELECT loan_id, member_id FROM raw_loans QUALIFY count(*) OVER (PARTITION BY member_id) = 1)
    USING (loan_id)
JOIN credit_updates USING (member_id)
WHERE NOT is_deleted AND loan_status ILIKE '%late%' AND delinq_2yrs >= 1 AND NOT isnan(delinq_2yrs)
    AND reported_at BETWEEN updated_at - INTERVAL 720 HOUR AND updated_at
