WITH reached AS (
    SELECT product_id, s.record_ts::DATE AS score_date, player_id, name AS player_name, score, min(s.seq) AS first_seq
    FROM {{complete_scores}} s JOIN {{current_players}} USING (player_id)
    GROUP BY ALL
)
SELECT product_id, score_date,
    (dense_rank() OVER (PARTITION BY product_id, score_date ORDER BY score DESC))::INTEGER AS place,
    player_id, player_name, score, first_seq
FROM reached
QUALIFY place <= 3
