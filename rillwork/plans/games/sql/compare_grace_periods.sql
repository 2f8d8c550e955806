WITH judged AS (
    SELECT *, clock >= window_start + to_seconds(60 + grace_seconds) AS dropped
    FROM (VALUES (0), (10), (15), (20), (30), (60), (120)) graces (grace_seconds)
    LEFT JOIN {{clocked_game_scores}} ON game_key IS NOT NULL
)
SELECT grace_seconds, count(seq) AS record_count, count(*) FILTER (dropped) AS dropped_count,
    count(DISTINCT window_key) FILTER (dropped) AS affected_windows
FROM judged
GROUP BY grace_seconds
