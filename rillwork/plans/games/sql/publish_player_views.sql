WITH updates AS (
    SELECT 'players' AS source_table, 0 AS turn, seq, record_ts, player_id FROM players
    UNION ALL SELECT 'player_counters', 1, seq, record_ts, player_id FROM player_counters
),
pointed AS (
    SELECT *,
        last_value(CASE WHEN turn = 0 THEN seq END IGNORE NULLS) OVER so_far AS player_seq,
        last_value(CASE WHEN turn = 1 THEN seq END IGNORE NULLS) OVER so_far AS counter_seq
    FROM updates
    WHERE player_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY player_id ORDER BY record_ts, turn, seq)
)
SELECT source_table, u.seq, u.player_id,
    coalesce(NOT p.tombstone, false) AS has_player,
    CASE WHEN NOT p.tombstone THEN p.name END AS name,
    c.counter,
    NOT has_player AND c.counter IS NULL AS deleted
FROM pointed u LEFT JOIN players p ON p.seq = player_seq LEFT JOIN player_counters c ON c.seq = counter_seq
