SELECT s.seq, s.player_id, s.product_id, s.score, v.player_name
FROM score_events s JOIN {{scores_with_player_versions}} v ON v.seq = s.seq AND v.matched
