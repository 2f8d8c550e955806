WITH firsts AS (
    SELECT product_id, score, player_id, p.name AS player_name, g.name AS game_name
    FROM {{complete_scores}} s
    JOIN {{current_players}} p USING (player_id)
    JOIN {{current_products}} g USING (product_id)
    QUALIFY s.seq = min(s.seq) OVER (PARTITION BY product_id, score)
),
boards AS (
    SELECT product_id, game_name,
        list(struct_pack(player_id, player_name, score) ORDER BY score DESC)[1:3] AS entries
    FROM firsts
    GROUP BY product_id, game_name
)
SELECT product_id, entries IS NOT NULL AS found, game_name, entries
FROM (SELECT product_id FROM products UNION SELECT product_id FROM score_events) LEFT JOIN boards USING (product_id)
WHERE product_id IS NOT NULL
