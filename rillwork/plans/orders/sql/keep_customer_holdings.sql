SELECT coalesce(e.customer_id, 'UNKNOWN') AS customer_id, count(c.seq) AS order_count,
    coalesce(sum(c.amount), 0) AS total_amount
FROM {{keyed_orders}} e LEFT JOIN {{keep_current_orders}} c ON c.seq = e.seq
GROUP BY 1
