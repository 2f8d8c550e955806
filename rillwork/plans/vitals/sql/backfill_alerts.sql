SELECT patient_id, window_start, beat_count::INTEGER AS heart_rate, r.seq AS temp_seq, device_ts AS temp_ts, temperature
FROM {{beats_per_minute}} JOIN {{timed_vitals}} r USING (patient_id)
WHERE beat_count >= 100 AND r.kind = 'temperature' AND temperature > 100.4::DOUBLE
    AND device_ts BETWEEN last_beat_ts - INTERVAL 60 SECOND AND last_beat_ts + INTERVAL 60 SECOND
