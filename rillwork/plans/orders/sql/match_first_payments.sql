WITH placed AS (
    SELECT * FROM {{keyed_orders}} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_ts, seq) = 1
),
tried AS (
    SELECT o.seq AS order_seq, p.seq AS payment_seq, o.order_id, o.record_ts
    FROM placed o
    LEFT JOIN {{keyed_payments}} p ON p.order_id = o.order_id
        AND p.record_ts > o.record_ts AND p.record_ts <= o.record_ts + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY p.record_ts, p.seq) = 1
)
SELECT order_seq, payment_seq, order_id, CASE WHEN payment_seq IS NULL THEN 'ABANDONED' ELSE 'MATCHED' END AS outcome
FROM tried
WHERE payment_seq IS NOT NULL OR {{last_event_time}} > record_ts + INTERVAL 10 MINUTE
UNION ALL
SELECT NULL, seq, order_id, 'ORPHAN' FROM {{keyed_payments}} ANTI JOIN tried ON payment_seq = seq
