SELECT player_id, p.seq IS NOT NULL AS has_player, counter IS NOT NULL AS has_counter, name, counter
FROM {{current_players}} p
FULL JOIN (SELECT player_id, counter FROM {{compact_counters}} WHERE counter IS NOT NULL) USING (player_id)
