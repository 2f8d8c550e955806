WITH RECURSIVE fitted AS (
    SELECT 0 AS pass, player_id, product_id, ln(score) AS y, 0::DOUBLE AS skill FROM {{complete_scores}} WHERE score > 0
    UNION ALL
    SELECT pass + 1, player_id, product_id, y, sum(y - level) OVER by_player / (count(*) OVER by_player + 1)
    FROM (SELECT *, avg(y - skill) OVER (PARTITION BY product_id) AS level FROM fitted WHERE pass < 10)
    WINDOW by_player AS (PARTITION BY player_id)
)
SELECT player_id, count(*) AS play_count, exp(any_value(skill)) AS rating FROM fitted WHERE pass = 10 GROUP BY player_id
