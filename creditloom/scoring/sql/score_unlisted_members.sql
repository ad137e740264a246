-- uses: loan_scores
SELECT * FROM loan_scores ANTI JOIN exclusion_lists USING (member_id)
