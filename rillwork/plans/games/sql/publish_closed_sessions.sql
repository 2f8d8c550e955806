SELECT * FROM {{keep_player_sessions}}
WHERE session_end + INTERVAL 6 MINUTE <= (
    SELECT date_trunc('millisecond', max(record_ts)) FROM {{score_events}} WHERE player_id IS NOT NULL
)
