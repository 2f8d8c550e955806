WITH hours AS (
    SELECT date_trunc('hour', record_ts) AS hour_start, count(*) AS record_count,
        count(*) FILTER (tombstone OR order_id IS NULL) AS invalid_count
    FROM {{payment_events}}
    GROUP BY ALL
)
SELECT h.*, h.invalid_count / h.record_count AS invalid_share, coalesce(b.invalid_count, 0) AS previous_invalid,
    h.invalid_count > previous_invalid AS rising
FROM hours h LEFT JOIN hours b ON b.hour_start = h.hour_start - INTERVAL 1 HOUR
