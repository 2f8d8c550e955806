SELECT log_partition, window_key, first(game_name ORDER BY seq) AS game_name,
    sum(coalesce(score, 0))::BIGINT AS total_score
FROM {{clocked_game_scores}}
WHERE game_key IS NOT NULL
    AND (clock IS NULL OR clock < window_start + INTERVAL 80 SECOND)
    AND final_clock >= window_start + INTERVAL 80 SECOND
GROUP BY log_partition, window_key
