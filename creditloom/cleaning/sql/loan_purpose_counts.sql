-- uses: cleaned_loans
SELECT loan_purpose, count(*) AS total,
    row_number() OVER (ORDER BY count(*) DESC, loan_purpose) AS sort_no
FROM cleaned_loans
GROUP BY loan_purpose
