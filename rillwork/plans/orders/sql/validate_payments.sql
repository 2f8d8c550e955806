WITH judged AS (
    SELECT *, CASE WHEN tombstone THEN 'null_payment' WHEN order_id IS NULL THEN 'no_order_id' END AS reason
    FROM payment_events
)
SELECT seq, CASE WHEN reason IS NULL THEN 'processed-payments' ELSE 'error-payments-topic' END AS destination,
    CASE WHEN reason IS NULL THEN order_id ELSE payment_id END AS record_key, reason
FROM judged
