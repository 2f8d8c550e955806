SELECT log_partition, patient_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS beat_count, max(event_ts) AS last_beat_ts
FROM (SELECT *, date_trunc('minute', event_ts) AS window_start FROM {{timed_vitals}})
WHERE kind = 'pulse' AND patient_id IS NOT NULL
    AND (clock IS NULL OR clock < window_start + INTERVAL 75 SECOND)
    AND final_clock >= window_start + INTERVAL 75 SECOND
GROUP BY log_partition, patient_id, window_start
