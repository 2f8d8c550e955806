WITH gaps AS (
    SELECT *, coalesce(record_ts > lag(record_ts) OVER by_time + INTERVAL 5 MINUTE, true) AS opens
    FROM {{score_events}}
    WHERE player_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY player_id ORDER BY record_ts, seq)
),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY player_id ORDER BY record_ts, seq) AS number FROM gaps)
SELECT player_id, min(record_ts) AS session_start, max(record_ts) AS session_end,
    count(*) AS play_count, sum(coalesce(score, 0)) AS total_score
FROM numbered
GROUP BY player_id, number
