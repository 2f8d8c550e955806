SELECT 'stream-output-topic' AS destination, seq, player_id, counter FROM player_counters
UNION ALL SELECT 'k-table-output-topic', seq, player_id, counter FROM player_counters WHERE player_id IS NOT NULL
