WITH placed AS (SELECT order_id, min(record_ts) AS placed_ts FROM {{keyed_orders}} GROUP BY order_id),
paid AS (
    SELECT min(record_ts - placed_ts) AS wait
    FROM placed JOIN {{keyed_payments}} p USING (order_id)
    WHERE status = 'SUCCESS' AND record_ts >= placed_ts
    GROUP BY order_id
)
SELECT deadline_minutes,
    (SELECT count(*) FROM paid WHERE wait <= to_minutes(deadline_minutes)) AS caught_count,
    (SELECT count(*) FROM paid WHERE wait > to_minutes(deadline_minutes)) AS missed_count
FROM (SELECT unnest([1, 2, 5, 10, 15, 30, 60]) AS deadline_minutes)
