SELECT player_id, (NOT arg_max(tombstone, seq))::BIGINT AS player_count
FROM players
WHERE player_id IS NOT NULL
GROUP BY player_id
HAVING NOT bool_and(tombstone)
