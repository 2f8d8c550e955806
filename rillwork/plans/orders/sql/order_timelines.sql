WITH merged AS (
    SELECT 'ORDER' AS event_type, seq, order_id, record_ts, status FROM {{keyed_orders}}
    UNION ALL SELECT 'PAYMENT', seq, order_id, record_ts, status FROM {{keyed_payments}}
),
placed AS (SELECT *, min(record_ts) FILTER (event_type = 'ORDER') OVER (PARTITION BY order_id) AS placed_ts FROM merged)
SELECT event_type, seq, order_id, record_ts, status, row_number() OVER so_far AS step,
    coalesce(bool_or(event_type = 'PAYMENT' AND record_ts > placed_ts) OVER so_far, false) AS in_sequence
FROM placed
WINDOW so_far AS (PARTITION BY order_id ORDER BY record_ts, event_type, seq)
