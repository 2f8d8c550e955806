SELECT o.seq AS order_seq, p.seq AS payment_seq, coalesce(o.order_id, p.order_id) AS order_id,
    o.record_ts AS order_ts, p.record_ts AS payment_ts, o.amount AS order_amount, p.amount AS payment_amount
FROM {{keyed_orders}} o
FULL JOIN {{keyed_payments}} p ON p.order_id = o.order_id
    AND p.record_ts BETWEEN o.record_ts - INTERVAL 5 MINUTE AND o.record_ts + INTERVAL 5 MINUTE
WHERE (o.seq IS NOT NULL AND p.seq IS NOT NULL)
    OR {{last_event_time}} > coalesce(o.record_ts, p.record_ts) + INTERVAL 5 MINUTE
