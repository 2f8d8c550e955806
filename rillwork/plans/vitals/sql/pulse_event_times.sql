SELECT seq, patient_id, event_ts,
    CASE
        WHEN device_ts IS NOT NULL THEN 'payload'
        WHEN event_time IS NOT NULL THEN 'malformed'
        WHEN clock IS NOT NULL THEN 'stream_time'
        ELSE 'none'
    END AS time_source
FROM {{timed_vitals}}
WHERE kind = 'pulse'
