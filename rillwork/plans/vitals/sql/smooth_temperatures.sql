-- The fold in closed form: a reading's weight fades by 0.8 with each later one.
WITH weighted AS (
    SELECT *, pow(0.8::DOUBLE, row_number() OVER (PARTITION BY patient_id ORDER BY seq DESC) - 1)
        * CASE WHEN seq = min(seq) OVER (PARTITION BY patient_id) THEN 1 ELSE 0.2 END AS weight
    FROM body_temp_events
    WHERE patient_id IS NOT NULL AND temperature IS NOT NULL
)
SELECT patient_id, sum(weight * temperature) AS smoothed, count(*) AS reading_count, max(seq) AS last_seq
FROM weighted
GROUP BY patient_id
