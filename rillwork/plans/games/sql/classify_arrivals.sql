SELECT seq, game_key, window_start, greatest(clock, record_ts) AS stream_time,
    CASE
        WHEN stream_time >= window_start + INTERVAL 80 SECOND THEN 'dropped'
        WHEN stream_time >= window_start + INTERVAL 60 SECOND THEN 'in_grace'
        WHEN stream_time > record_ts THEN 'out_of_order'
        ELSE 'in_order'
    END AS verdict
FROM {{clocked_game_scores}}
