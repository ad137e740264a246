-- uses: usable_defaulters
SELECT member_id, coalesce(trunc(delinq_2yrs), 0)::INT AS delinq_2yrs, delinq_amnt,
    trunc(mths_since_last_delinq)::INT AS mths_since_last_delinq
FROM usable_defaulters AS given
WHERE trunc(given.delinq_2yrs) > 0 OR given.mths_since_last_delinq > 0
