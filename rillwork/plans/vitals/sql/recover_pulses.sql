WITH letters AS (
    SELECT seq, patient_id,
        CASE
            WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}')
                THEN TRY_CAST(event_time AS TIMESTAMP)
            WHEN regexp_full_match(event_time, '\d{13}') THEN epoch_ms(event_time::BIGINT)
        END AS repaired_ts
    FROM {{timed_vitals}}
    WHERE kind = 'pulse' AND event_time IS NOT NULL AND device_ts IS NULL
)
SELECT seq, patient_id, repaired_ts IS NOT NULL AS recovered, repaired_ts AS event_ts FROM letters
