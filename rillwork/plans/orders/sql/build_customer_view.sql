WITH per_order AS (
    SELECT o.order_id, o.customer_id, o.amount, e.record_ts,
        sum(payment_amount) FILTER (payment_status = 'SUCCESS') AS paid,
        count(*) FILTER (payment_status = 'SUCCESS') AS successes,
        count(*) FILTER (payment_status = 'FAILED') AS failures
    FROM {{keep_current_orders}} o
    JOIN {{order_events}} e ON e.seq = o.seq
    LEFT JOIN {{keep_payments_with_orders}} p ON p.order_id = o.order_id
    GROUP BY ALL
)
SELECT coalesce(customer_id, 'UNKNOWN') AS customer_id, count(*) AS order_count,
    coalesce(sum(amount), 0) AS ordered_amount, max(record_ts) AS last_change_ts,
    coalesce(sum(paid), 0) AS paid_amount, sum(failures)::BIGINT AS failed_count,
    count(*) FILTER (successes = 0) AS unpaid_count
FROM per_order
GROUP BY 1
