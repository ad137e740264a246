-- Each feed's segments once the months before August 2024 are compacted.
WITH arrivals AS (
    SELECT 'repayment_updates' AS feed, received_at FROM repayment_updates
    UNION ALL
    SELECT 'credit_updates', received_at FROM credit_updates
), placed AS (
    SELECT feed, received_at, make_timestamp(epoch_us(received_at))::DATE AS received_on,
        received_on < DATE '2024-08-01' AS compacted,
        if(compacted, date_trunc('month', received_on)::DATE, received_on) AS segment_start
    FROM arrivals
)
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY segment_start))::INT AS segment_no,
    segment_start, compacted, count(*) AS row_count,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM placed
GROUP BY feed, segment_start, compacted
