SELECT player_id, name, seq, record_ts
FROM {{players}}
WHERE player_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY player_id) AND NOT tombstone
