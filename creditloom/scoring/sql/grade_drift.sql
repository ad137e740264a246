-- uses: rated_extract
WITH shares AS (
    SELECT year(issue_month)::INT AS issue_year, class, count(*) AS loans,
        (count(*) FILTER (coalesce(loan_final_grade, '-') = class) + 0.5) / (count(*) + 3.5)
            AS share
    FROM (SELECT *, unnest(['A', 'B', 'C', 'D', 'E', 'F', '-']) AS class FROM rated_extract)
    WHERE issue_month IS NOT NULL
    GROUP BY issue_year, class
)
SELECT p.issue_year, p.loans, sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares AS p
LEFT JOIN shares AS q ON q.issue_year = p.issue_year - 1 AND q.class = p.class
GROUP BY ALL
