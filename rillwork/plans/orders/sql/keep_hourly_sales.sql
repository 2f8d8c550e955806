WITH sales AS (
    SELECT * FROM {{keyed_orders}} WHERE status = 'COMPLETED' QUALIFY seq = min(seq) OVER (PARTITION BY order_id)
)
SELECT date_trunc('hour', record_ts) AS hour_start, count(*) AS sale_count, coalesce(sum(amount), 0) AS revenue
FROM sales
GROUP BY ALL
