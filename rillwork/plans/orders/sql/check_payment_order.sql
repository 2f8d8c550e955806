SELECT o.seq AS order_seq, p.seq AS payment_seq, o.order_id, o.record_ts AS order_ts, p.record_ts AS payment_ts,
    CASE
        WHEN p.seq IS NULL THEN 'PENDING_PAYMENT'
        WHEN p.record_ts < o.record_ts THEN 'FRAUD_SUSPECTED'
        ELSE 'VALID_PAYMENT'
    END AS verdict
FROM {{keyed_orders}} o
LEFT JOIN {{keyed_payments}} p ON p.order_id = o.order_id
    AND p.record_ts BETWEEN o.record_ts - INTERVAL 10 MINUTE AND o.record_ts + INTERVAL 10 MINUTE
