SELECT record_ts::DATE AS record_date, log_partition,
    count(*) AS record_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM {{pulse_events}}
GROUP BY ALL
