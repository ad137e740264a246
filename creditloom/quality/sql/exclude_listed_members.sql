SELECT * FROM raw_loans ANTI JOIN exclusion_lists USING (member_id)
