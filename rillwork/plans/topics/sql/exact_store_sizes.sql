SELECT 'players' AS source_table, count(player_id) AS record_count, count(DISTINCT player_id) AS key_count FROM players
UNION ALL SELECT 'order_events', count(order_id), count(DISTINCT order_id) FROM order_events
UNION ALL SELECT 'payment_events', count(payment_id), count(DISTINCT payment_id) FROM payment_events
UNION ALL SELECT 'game_scores', count(game_key), count(DISTINCT game_key) FROM game_scores
UNION ALL SELECT 'pulse_events', count(patient_id), count(DISTINCT patient_id) FROM pulse_events
