-- uses: keyed_extract
WITH issued AS (SELECT issue_month, funded_amnt FROM keyed_extract WHERE funded_amnt IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(issue_month), max(issue_month), INTERVAL 1 MONTH))::DATE
        AS issue_month
    FROM issued
),
months AS (
    SELECT issue_month, count(funded_amnt) AS loans,
        coalesce(sum(funded_amnt), 0)::DECIMAL(28, 2) AS funded_total
    FROM calendar LEFT JOIN issued USING (issue_month)
    GROUP BY issue_month
)
SELECT *, (sum(funded_total) OVER (ORDER BY issue_month))::DECIMAL(28, 2) AS funded_to_date,
    funded_total / nullif(lag(funded_total, 12) OVER (ORDER BY issue_month), 0)
        AS funded_vs_prior_year
FROM months
