SELECT product_id, record_ts::DATE AS score_date, count(*) AS play_count, count(DISTINCT player_id) AS player_count
FROM {{score_events}}
WHERE player_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
