SELECT patient_id, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM pulse_events
WHERE patient_id IS NOT NULL
GROUP BY patient_id
QUALIFY approx_count * 100 >= total_count
