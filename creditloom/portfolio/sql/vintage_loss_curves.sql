-- uses: keyed_extract
WITH loans AS (
    SELECT *, year(issue_month)::INT AS issue_year,
        count(*) OVER (PARTITION BY year(issue_month)) AS all_loans,
        sum(funded_amnt) OVER (PARTITION BY year(issue_month)) AS all_funded,
        greatest(0, CASE WHEN regexp_full_match(last_pymnt_d, '[A-Z][a-z]{2}-[1-9][0-9]{3}')
            THEN date_diff('month', issue_month, try_strptime(last_pymnt_d, '%b-%Y')) END)::INT
            AS months_on_book,
        greatest(0, funded_amnt - coalesce(total_rec_prncp, 0)) AS loss
    FROM keyed_extract
    WHERE funded_amnt > 0 AND issue_month IS NOT NULL
)
SELECT issue_year, months_on_book, count(*) AS charged_off,
    sum(loss)::DECIMAL(28, 2) AS lost_principal,
    sum(count(*)) OVER so_far / all_loans AS cumulative_rate,
    sum(sum(loss)) OVER so_far / all_funded AS cumulative_loss_share
FROM loans
WHERE loan_status ILIKE '%charged off%'
GROUP BY issue_year, months_on_book, all_loans, all_funded
WINDOW so_far AS (PARTITION BY issue_year ORDER BY months_on_book)
