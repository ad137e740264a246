-- uses: cleaned_loans
SELECT issue_year, count(*) AS loans, sum(funded_amount)::DECIMAL(28, 2) AS funded_total,
    CASE WHEN issue_year = 2023 THEN 2 ELSE 1 END AS load_no
FROM (
    SELECT *, coalesce(CASE WHEN regexp_full_match(issue_date, '[A-Z][a-z]{2}-[1-9][0-9]{3}')
        THEN year(try_strptime(issue_date, '%b-%Y')) END, 0)::INT AS issue_year
    FROM cleaned_loans
)
GROUP BY issue_year
