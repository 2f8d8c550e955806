WITH placed AS (SELECT order_id, min(record_ts) AS placed_ts FROM {{keyed_orders}} GROUP BY order_id),
tried AS (
    SELECT o.order_id, placed_ts, count(p.seq) AS attempts, min(record_ts) FILTER (status = 'SUCCESS') AS paid_ts
    FROM placed o
    LEFT JOIN {{keyed_payments}} p ON p.order_id = o.order_id
        AND record_ts BETWEEN placed_ts AND placed_ts + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT date_trunc('hour', placed_ts) AS hour_start, count(*) AS order_count,
    count(*) FILTER (attempts > 0) AS attempted_count, count(paid_ts) AS paid_count,
    avg((epoch_us(paid_ts) - epoch_us(placed_ts)) / 1e6) AS avg_seconds_to_pay
FROM tried
GROUP BY ALL
