WITH product_versions AS (
    SELECT * FROM {{products}} QUALIFY seq = max(seq) OVER (PARTITION BY product_id, record_ts)
),
firsts AS (
    SELECT s.product_id, s.score, s.player_id, v.player_name, g.name AS game_name
    FROM {{complete_scores}} s
    JOIN {{scores_with_player_versions}} v ON v.seq = s.seq AND v.matched
    ASOF JOIN product_versions g ON g.product_id = s.product_id AND s.record_ts >= g.record_ts
    WHERE NOT g.tombstone
    QUALIFY row_number() OVER (PARTITION BY s.product_id, s.score ORDER BY s.record_ts, s.seq) = 1
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY score DESC))::INTEGER AS place,
    score, player_id, player_name, game_name
FROM firsts
QUALIFY place <= 3
