-- Amounts are in cents, and the rate in hundredths of a percent.
WITH RECURSIVE schedule AS (
    SELECT 0 AS month_no, (int_rate * 100)::HUGEINT AS rate, (installment * 100)::HUGEINT AS due,
        0::HUGEINT AS interest, 0::HUGEINT AS principal,
        ((funded_amnt - total_rec_prncp) * 100)::HUGEINT AS closing_balance
    FROM loan_extract
    WHERE loan_status ILIKE '%current%' AND installment > 0 AND int_rate >= 0
    UNION ALL
    SELECT month_no + 1, rate, due, (2 * closing_balance * rate + 120000) // 240000 AS charged,
        if(month_no = 59, closing_balance, least(greatest(due - charged, 0), closing_balance))
            AS repaid,
        closing_balance - repaid
    FROM schedule
    WHERE closing_balance > 0
)
SELECT month_no, count(*) AS loans,
    (sum(COLUMNS('interest|principal|closing_balance'))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
FROM schedule
WHERE month_no > 0
GROUP BY month_no
