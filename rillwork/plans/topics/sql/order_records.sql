-- The published orders, without the payload text, whose notation is open.
SELECT seq, order_id AS record_key,
    CASE WHEN NOT tombstone THEN customer_id END AS customer_id,
    CASE WHEN NOT tombstone THEN amount END AS amount,
    CASE WHEN NOT tombstone THEN status END AS status
FROM order_events
