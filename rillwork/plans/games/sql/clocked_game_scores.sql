SELECT *,
    date_trunc('minute', record_ts) AS window_start,
    game_key || '@' || epoch_ms(window_start) AS window_key,
    max(record_ts) OVER (
        PARTITION BY log_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS clock,
    max(record_ts) OVER (PARTITION BY log_partition) AS final_clock
FROM {{game_scores}}
