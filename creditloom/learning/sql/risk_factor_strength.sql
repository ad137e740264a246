-- uses: tidy_extract
WITH banded AS (
    SELECT loan_status ILIKE '%charged off%' AS lost,
        coalesce(COLUMNS(['grade', 'home_ownership', 'emp_length', 'verification_status', 'purpose',
            'term']), 'missing'),
        [CASE WHEN n IS NULL OR isnan(n) OR n < 0 THEN 'missing' WHEN n < 1 THEN '0'
            WHEN n < 3 THEN '1-2' WHEN n < 6 THEN '3-5' ELSE '6+' END
            FOR n IN [COLUMNS('2yrs|pub_rec|inq_last')]][1]
    FROM tidy_extract
    WHERE regexp_matches(lower(loan_status), 'charged off|fully paid')
),
shares AS (
    SELECT factor, band, count(*) FILTER (NOT lost) AS paid, count(*) FILTER (lost) AS charged_off,
        (paid + 0.5) / sum(paid + 0.5) OVER (PARTITION BY factor) AS p,
        (charged_off + 0.5) / sum(charged_off + 0.5) OVER (PARTITION BY factor) AS c
    FROM banded UNPIVOT (band FOR factor IN (COLUMNS(* EXCLUDE lost)))
    GROUP BY factor, band
)
SELECT factor, band, paid, charged_off, ln(p / c) AS weight_of_evidence,
    sum((p - c) * ln(p / c)) OVER (PARTITION BY factor) AS information_value
FROM shares
