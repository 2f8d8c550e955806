SELECT seq, epoch_ms(date_trunc('millisecond', record_ts)) AS created_at, player_id, product_id, score
FROM {{complete_scores}}
