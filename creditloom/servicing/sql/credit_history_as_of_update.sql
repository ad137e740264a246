SELECT update_id, loan_id, updated_at, owners.member_id, report_id, reported_at, delinq_2yrs,
    pub_rec,
    inq_last_6mths
FROM repayment_updates
LEFT JOIN (SELECT loan_id, min(member_id) AS member_id FROM raw_loans GROUP BY ALL) AS owners
    USING (loan_id)
LEFT JOIN credit_updates AS report
    ON report.member_id = owners.member_id AND report.received_at <= updated_at
WHERE NOT is_deleted
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY reported_at DESC, report_id DESC) = 1
