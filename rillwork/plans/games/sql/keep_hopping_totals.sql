SELECT product_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS play_count, sum(score) AS total_score, max(score) AS best_score
FROM (SELECT *, date_trunc('minute', record_ts) - to_minutes(unnest(range(5))) AS window_start FROM {{score_events}})
WHERE product_id IS NOT NULL
GROUP BY product_id, window_start
