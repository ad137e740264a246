-- uses: distinct_updates
SELECT make_timestamp(epoch_us(updated_at))::DATE AS update_day,
    coalesce(status, 'missing') AS status,
    count(*) FILTER (NOT late) AS timely_updates, count(*) FILTER (late) AS late_updates,
    coalesce(sum(last_pymnt_amnt) FILTER (NOT late), 0)::DECIMAL(28, 2) AS timely_payments
FROM (SELECT *, received_at > updated_at + INTERVAL 168 HOUR AS late FROM distinct_updates)
WHERE NOT is_deleted
GROUP BY ALL
