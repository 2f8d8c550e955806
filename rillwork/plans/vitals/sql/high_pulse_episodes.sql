WITH high AS (
    SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY patient_id ORDER BY window_start)) AS run
    FROM {{beats_per_minute}}
    WHERE beat_count >= 100
)
SELECT patient_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 MINUTE AS episode_end,
    count(*) AS minute_count, sum(high.beat_count)::BIGINT AS beat_count, max(high.beat_count) AS peak_rate
FROM high
GROUP BY patient_id, run
