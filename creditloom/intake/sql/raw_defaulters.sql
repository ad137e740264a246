-- The extract's credit histories. Used ahead of other definitions, this stands in for the input
-- table.
-- uses: tidy_extract
SELECT member_id, delinq_2yrs, delinq_amnt, pub_rec, pub_rec_bankruptcies, inq_last_6mths,
    total_rec_late_fee, mths_since_last_delinq, mths_since_last_record
FROM tidy_extract
