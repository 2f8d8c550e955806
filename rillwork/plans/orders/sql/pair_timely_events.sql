WITH timely_orders AS (
    SELECT * FROM {{order_events}}
    QUALIFY max(record_ts) OVER (PARTITION BY log_partition ORDER BY seq) <= record_ts + INTERVAL 6 MINUTE
),
timely_payments AS (
    SELECT * FROM {{payment_events}}
    QUALIFY max(record_ts) OVER (PARTITION BY log_partition ORDER BY seq) <= record_ts + INTERVAL 6 MINUTE
)
SELECT o.seq AS order_seq, p.seq AS payment_seq, order_id, o.record_ts AS order_ts, p.record_ts AS payment_ts,
    p.status AS payment_status
FROM timely_orders o JOIN timely_payments p USING (order_id)
WHERE NOT o.tombstone AND NOT p.tombstone
    AND p.record_ts BETWEEN o.record_ts - INTERVAL 5 MINUTE AND o.record_ts + INTERVAL 5 MINUTE
