-- uses: bad_members
SELECT dataset, member_id,
    CASE WHEN member_id IN (SELECT member_id FROM bad_members) THEN 'rejected' ELSE 'kept' END
        AS disposition,
    count(*) AS row_count
FROM (
    SELECT 'customers' AS dataset, member_id FROM cleaned_customers
    UNION ALL SELECT 'delinquencies', member_id FROM delinquencies
    UNION ALL SELECT 'record_details', member_id FROM record_details
)
GROUP BY dataset, member_id
