-- Both vital-sign logs with each record's parsed time, and its partition's clock before it and at the end.
WITH records AS (
    SELECT 'pulse' AS kind, * FROM {{pulse_events}}
    UNION ALL BY NAME SELECT 'temperature' AS kind, * FROM {{body_temp_events}}
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)'
        )
            THEN date_trunc('millisecond', make_timestamp(epoch_us(TRY_CAST(event_time AS TIMESTAMPTZ))))
        END AS device_ts
    FROM records
)
SELECT *,
    max(device_ts) OVER (
        PARTITION BY kind, log_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS clock,
    max(device_ts) OVER (PARTITION BY kind, log_partition) AS final_clock,
    CASE WHEN event_time IS NULL THEN clock ELSE device_ts END AS event_ts
FROM parsed
