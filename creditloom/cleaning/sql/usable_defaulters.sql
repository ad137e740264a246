-- Raw credit histories with a tidied key, and without counters that are NaN or too large.
SELECT nullif(trim(member_id, ' '), '') AS member_id, delinq_amnt,
    CASE WHEN COLUMNS('2yrs|pub_rec|mths') BETWEEN -2147483648 AND 2147483647
        THEN COLUMNS('2yrs|pub_rec|mths') END
FROM raw_defaulters
