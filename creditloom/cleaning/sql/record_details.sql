-- uses: usable_defaulters
SELECT member_id,
    coalesce(trunc(COLUMNS(['pub_rec', 'pub_rec_bankruptcies', 'inq_last_6mths'])), 0)::INT
FROM usable_defaulters
