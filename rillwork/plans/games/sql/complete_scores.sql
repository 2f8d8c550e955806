SELECT * FROM {{score_events}} WHERE player_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
