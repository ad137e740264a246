WITH arrivals AS (
    SELECT 'repayment_updates' AS feed, update_id AS id, received_at,
        epoch_us(received_at) - epoch_us(updated_at) AS delay
    FROM repayment_updates
    UNION ALL
    SELECT 'credit_updates', report_id, received_at, epoch_us(received_at) - epoch_us(reported_at)
    FROM credit_updates
)
SELECT feed, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month,
    count(DISTINCT id) AS reports, count(*) - reports AS redeliveries,
    count(DISTINCT id) FILTER (delay > 7 * 86400e6) AS late_reports,
    max(delay) / 86400e6 AS longest_delay_days
FROM arrivals
GROUP BY feed, received_month
