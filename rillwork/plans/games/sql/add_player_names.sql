SELECT s.seq, player_id, product_id, score, name AS player_name
FROM score_events s JOIN {{current_players}} USING (player_id)
