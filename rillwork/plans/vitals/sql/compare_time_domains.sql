SELECT 'ingestion' AS time_domain, date_trunc('minute', record_ts) AS window_start, count(*) AS beat_count
FROM {{pulse_events}}
GROUP BY 2
UNION ALL
SELECT 'event', date_trunc('minute', device_ts), count(*)
FROM {{timed_vitals}}
WHERE kind = 'pulse' AND device_ts IS NOT NULL
GROUP BY 2
