-- All beats per minute, and those that came before any record had passed the minute's grace period.
WITH beats AS (
    SELECT patient_id, device_ts, date_trunc('minute', device_ts) AS window_start,
        max(device_ts) OVER (ORDER BY seq) < window_start + INTERVAL 75 SECOND AS timely
    FROM {{timed_vitals}}
    WHERE kind = 'pulse' AND device_ts IS NOT NULL
)
SELECT patient_id, window_start, count(*) AS beat_count, count(*) FILTER (timely) AS timely_count,
    max(device_ts) AS last_beat_ts
FROM beats
WHERE patient_id IS NOT NULL
GROUP BY ALL
