-- uses: surviving_customers
SELECT member_id, coalesce(length, median(length) OVER ()) AS emp_length,
    coalesce(credit_limit, median(credit_limit) OVER ()) AS total_high_credit_limit,
    length IS NULL AS length_missing, credit_limit IS NULL AS limit_missing
FROM (
    SELECT member_id, parsed_years::DECIMAL(11, 1) AS length,
        tot_hi_cred_lim::DECIMAL(19, 3) AS credit_limit
    FROM surviving_customers
)
