SELECT game_key, TIMESTAMP '2025-03-04' AS window_start, count(*) AS record_count,
    sum(coalesce(score, 0))::BIGINT AS total_score, max(record_ts) AS last_ts
FROM {{game_scores}}
WHERE game_key IS NOT NULL AND record_ts >= TIMESTAMP '2025-03-04'
GROUP BY game_key
