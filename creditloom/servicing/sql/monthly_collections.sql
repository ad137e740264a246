WITH month_ends AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(updated_at)))::DATE AS month_start
    FROM repayment_updates
    WHERE NOT is_deleted AND COLUMNS('loan_id|total_rec_') IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_id, month_start ORDER BY updated_at DESC, update_id DESC)
),
rises AS (
    SELECT month_start,
        m.total_rec_prncp - coalesce(lag(m.total_rec_prncp) OVER w, o.total_rec_prncp, 0)
            AS principal,
        m.total_rec_int - coalesce(lag(m.total_rec_int) OVER w, o.total_rec_int, 0) AS interest,
        m.total_rec_late_fee - coalesce(lag(m.total_rec_late_fee) OVER w, o.total_rec_late_fee, 0)
            AS late_fees
    FROM month_ends AS m
    LEFT JOIN (SELECT loan_id, max(COLUMNS('total_rec_')) FROM raw_repayments GROUP BY ALL) AS o
        USING (loan_id)
    WINDOW w AS (PARTITION BY loan_id ORDER BY month_start)
)
SELECT month_start, count(*) AS loans, sum(COLUMNS(* EXCLUDE month_start))::DECIMAL(28, 2)
FROM rises
GROUP BY month_start
