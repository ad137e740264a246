WITH reported AS (
    SELECT member_id, count(DISTINCT report_id) AS reports, max(reported_at) AS last_reported_at,
        arg_max(delinq_amnt, (reported_at, report_id)) AS delinq_amnt,
        arg_max(nullif(COLUMNS('2yrs|pub_rec|mths'), 'NaN'::DOUBLE), (reported_at, report_id))
    FROM credit_updates
    GROUP BY member_id
),
filed AS (
    SELECT member_id, max(delinq_amnt) AS delinq_amnt,
        max(nullif(COLUMNS('2yrs|pub_rec|mths'), 'NaN'::DOUBLE))
    FROM raw_defaulters
    GROUP BY member_id
)
SELECT member_id, coalesce(r.delinq_2yrs, f.delinq_2yrs) AS delinq_2yrs,
    coalesce(r.delinq_amnt, f.delinq_amnt) AS delinq_amnt,
    coalesce(r.pub_rec, f.pub_rec) AS pub_rec,
    coalesce(r.pub_rec_bankruptcies, f.pub_rec_bankruptcies) AS pub_rec_bankruptcies,
    coalesce(r.inq_last_6mths, f.inq_last_6mths) AS inq_last_6mths,
    coalesce(r.mths_since_last_delinq, f.mths_since_last_delinq) AS mths_since_last_delinq,
    coalesce(r.mths_since_last_record, f.mths_since_last_record) AS mths_since_last_record,
    coalesce(reports, 0) AS reports, last_reported_at
FROM reported AS r FULL JOIN filed AS f USING (member_id)
