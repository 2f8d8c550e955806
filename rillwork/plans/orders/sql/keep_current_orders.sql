SELECT order_id, seq, customer_id, amount, status
FROM order_events
WHERE order_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY order_id) AND NOT tombstone
