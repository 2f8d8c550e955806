SELECT 'players' AS store, count(*) AS entry_count FROM {{current_players}}
UNION ALL SELECT 'products', count(*) FROM {{current_products}}
UNION ALL SELECT 'counters', count(counter) FROM {{compact_counters}}
UNION ALL SELECT 'leader-boards', count(*) FROM {{rebuild_leaderboards}} WHERE found
