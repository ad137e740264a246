-- uses: delinquencies, flagged_record_details, record_details
SELECT 'delinquencies' AS dataset, * FROM delinquencies
UNION ALL BY NAME SELECT 'record_members' AS dataset, member_id FROM flagged_record_details
UNION ALL BY NAME SELECT 'record_details' AS dataset, * FROM record_details
