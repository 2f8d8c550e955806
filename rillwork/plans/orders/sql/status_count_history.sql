WITH moves AS (
    SELECT seq, CASE WHEN NOT tombstone THEN coalesce(status, 'UNKNOWN') END AS entered,
        lag(entered) OVER (PARTITION BY order_id ORDER BY seq) AS vacated
    FROM order_events
    WHERE order_id IS NOT NULL
    QUALIFY entered IS DISTINCT FROM vacated
),
deltas AS (SELECT seq, entered AS status, 1 AS delta FROM moves UNION ALL SELECT seq, vacated, -1 FROM moves)
SELECT *, (sum(delta) OVER (PARTITION BY status ORDER BY seq))::BIGINT AS order_count
FROM deltas
WHERE status IS NOT NULL
