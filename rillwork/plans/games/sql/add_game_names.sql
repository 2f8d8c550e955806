SELECT seq, player_id::VARCHAR AS record_key, product_id, score, name AS game_name
FROM score_events JOIN {{current_products}} USING (product_id)
