WITH current_payments AS (
    SELECT * FROM payment_events
    WHERE payment_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY payment_id) AND NOT tombstone
)
SELECT payment_id, order_id, p.amount AS payment_amount, p.status AS payment_status,
    customer_id, o.amount AS order_amount, o.status AS order_status
FROM current_payments p JOIN {{keep_current_orders}} o USING (order_id)
