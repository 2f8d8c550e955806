SELECT player_id, seq, record_ts, counter, count(*) OVER (PARTITION BY player_id) - 1 AS removed_count
FROM {{player_counters}}
WHERE player_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY player_id)
