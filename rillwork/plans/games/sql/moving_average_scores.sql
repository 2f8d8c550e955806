WITH scores AS (SELECT * FROM {{score_events}} WHERE product_id IS NOT NULL AND score IS NOT NULL),
windows AS (
    SELECT DISTINCT product_id, record_ts AS window_start, record_ts + INTERVAL 5 MINUTE AS window_end FROM scores
)
SELECT w.product_id, window_start, window_end, count(*) AS play_count, avg(score) AS avg_score
FROM windows w JOIN scores s ON s.product_id = w.product_id AND s.record_ts BETWEEN window_start AND window_end
GROUP BY ALL
