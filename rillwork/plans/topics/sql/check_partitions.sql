WITH split_keys AS (SELECT game_key FROM game_scores GROUP BY game_key HAVING count(DISTINCT log_partition) > 1)
SELECT log_partition, count(*) AS record_count, count(DISTINCT game_key) AS key_count,
    count(DISTINCT game_key) FILTER (game_key IN (SELECT game_key FROM split_keys)) AS split_key_count,
    max(record_ts) AS stream_time,
    (epoch_us(max(max(record_ts)) OVER ()) - epoch_us(max(record_ts))) / 1e6 AS lag_seconds
FROM {{game_scores}}
GROUP BY log_partition
