-- uses: usable_defaulters
SELECT member_id, pub_rec, pub_rec_bankruptcies, inq_last_6mths
FROM usable_defaulters
WHERE pub_rec > 0 OR pub_rec_bankruptcies > 0 OR inq_last_6mths > 0
