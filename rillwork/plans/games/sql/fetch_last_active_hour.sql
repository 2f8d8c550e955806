WITH minutes AS (
    SELECT game_key, date_trunc('minute', record_ts) AS window_start, sum(coalesce(score, 0))::BIGINT AS total_score
    FROM {{game_scores}}
    WHERE game_key IS NOT NULL
    GROUP BY ALL
)
SELECT game_key, window_start, window_start + INTERVAL 1 MINUTE AS window_end, total_score
FROM minutes
QUALIFY window_start >= max(window_start) OVER (PARTITION BY game_key) - INTERVAL 60 MINUTE
