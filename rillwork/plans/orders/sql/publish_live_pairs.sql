SELECT o.seq AS order_seq, p.seq AS payment_seq, o.order_id,
    o.record_ts AS order_ts, p.record_ts AS payment_ts, p.status AS payment_status
FROM {{keyed_orders}} o
JOIN {{keyed_payments}} p ON p.order_id = o.order_id
    AND p.record_ts BETWEEN o.record_ts - INTERVAL 5 MINUTE AND o.record_ts + INTERVAL 5 MINUTE
