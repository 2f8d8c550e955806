SELECT seq, customer_id,
    coalesce(sum(amount) FILTER (status = 'COMPLETED') OVER so_far, 0) AS total_amount,
    count(*) OVER so_far AS order_count,
    total_amount / order_count AS avg_order_value
FROM (SELECT * REPLACE (coalesce(customer_id, 'UNKNOWN') AS customer_id) FROM order_events WHERE NOT tombstone)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY seq)
