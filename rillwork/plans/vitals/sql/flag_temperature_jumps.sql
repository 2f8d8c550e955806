WITH readings AS (SELECT * FROM {{timed_vitals}} WHERE unit = 'F' AND temperature IS NOT NULL)
SELECT r.seq, r.patient_id, r.device_ts AS event_ts, r.temperature,
    count(*) AS baseline_count, avg(b.temperature) AS baseline_avg
FROM readings r
JOIN readings b ON b.patient_id = r.patient_id
    AND b.device_ts >= r.device_ts - INTERVAL 5 MINUTE AND b.device_ts < r.device_ts
GROUP BY r.seq, r.patient_id, r.device_ts, r.temperature
HAVING baseline_count >= 3 AND round(abs(r.temperature - baseline_avg), 6) > 1.5
