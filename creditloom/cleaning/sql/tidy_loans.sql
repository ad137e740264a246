-- Raw loans without outer spaces or empty text, each with its first missing required column.
SELECT *,
    CASE WHEN loan_amnt IS NULL THEN 'loan_amnt' WHEN funded_amnt IS NULL THEN 'funded_amnt'
        WHEN term IS NULL THEN 'term' WHEN int_rate IS NULL THEN 'int_rate'
        WHEN installment IS NULL THEN 'installment' WHEN issue_d IS NULL THEN 'issue_d'
        WHEN loan_status IS NULL THEN 'loan_status' WHEN purpose IS NULL THEN 'purpose'
    END AS first_missing
FROM (
    SELECT loan_amnt, funded_amnt, int_rate, installment,
        nullif(trim(COLUMNS(* EXCLUDE (loan_amnt, funded_amnt, int_rate, installment)), ' '), '')
    FROM raw_loans
)
