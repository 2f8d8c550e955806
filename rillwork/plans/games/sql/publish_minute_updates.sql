SELECT seq, window_key, first_value(game_name) OVER so_far AS game_name,
    (sum(coalesce(score, 0)) OVER so_far)::BIGINT AS total_score
FROM {{clocked_game_scores}}
WHERE game_key IS NOT NULL AND (clock IS NULL OR clock < window_start + INTERVAL 80 SECOND)
WINDOW so_far AS (PARTITION BY log_partition, game_key, window_start ORDER BY seq)
