SELECT o.seq AS order_seq, p.seq AS payment_seq, o.order_id, customer_id, o.amount AS order_amount,
    payment_id, p.amount AS payment_amount, method,
    CASE p.status WHEN 'SUCCESS' THEN 'PAYMENT_PAID' WHEN 'FAILED' THEN 'PAYMENT_FAILED' ELSE 'PENDING_PAYMENT' END
        AS join_status
FROM {{keyed_orders}} o
LEFT JOIN {{keyed_payments}} p ON p.order_id = o.order_id
    AND p.record_ts BETWEEN o.record_ts AND o.record_ts + INTERVAL 10 MINUTE
WHERE p.seq IS NOT NULL OR {{last_event_time}} > o.record_ts + INTERVAL 10 MINUTE
