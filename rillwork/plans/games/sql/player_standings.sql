SELECT product_id, player_id, max(score) AS best_score,
    rank() OVER (PARTITION BY product_id ORDER BY max(score) DESC) AS rank
FROM {{complete_scores}}
GROUP BY product_id, player_id
