WITH parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc, doc ->> 'timestamp' AS time_text, topic = 'pulse-events' AS is_pulse,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
            THEN date_trunc('millisecond', make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ))))
        END AS device_ts
    FROM {{load_topics}}
    WHERE topic IN ('pulse-events', 'body-temp-events')
)
SELECT seq, topic,
    CASE
        WHEN coalesce(record_key, '') = '' THEN 'no_key'
        WHEN payload = '' THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
        WHEN NOT is_pulse AND json_type(doc, '$.temperature') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            THEN 'corrupt'
        WHEN time_text IS NOT NULL AND device_ts IS NULL THEN 'bad_time'
        ELSE 'ok'
    END AS outcome,
    CASE WHEN outcome = 'ok' THEN record_key END AS patient_id,
    CASE WHEN outcome = 'ok' THEN device_ts END AS event_ts,
    CASE WHEN outcome = 'ok' AND NOT is_pulse THEN TRY_CAST(doc ->> 'temperature' AS DOUBLE) END AS temperature,
    CASE WHEN outcome = 'ok' AND NOT is_pulse THEN doc ->> 'unit' END AS unit
FROM parsed
