SELECT c.log_partition, patient_id, window_start, beat_count::INTEGER AS heart_rate,
    r.seq AS temp_seq, r.event_ts AS temp_ts, temperature, unit
FROM {{closed_pulse_counts}} c JOIN {{timed_vitals}} r USING (patient_id)
WHERE beat_count >= 100 AND r.kind = 'temperature' AND temperature > 100.4::DOUBLE
    AND (r.clock IS NULL OR r.clock <= r.event_ts + INTERVAL 70 SECOND)
    AND r.event_ts BETWEEN last_beat_ts - INTERVAL 60 SECOND AND last_beat_ts + INTERVAL 60 SECOND
