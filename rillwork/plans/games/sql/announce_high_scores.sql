WITH boards AS (
    SELECT *, coalesce(list_reverse_sort(list_distinct(list(score) OVER earlier))[1:3], []) AS board
    FROM {{complete_scores}}
    WINDOW earlier AS (PARTITION BY product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, product_id, player_id, score,
    (1 + len([held FOR held IN board IF held > score]))::INTEGER AS place, board[3] AS evicted_score
FROM boards
WHERE NOT list_contains(board, score) AND (len(board) < 3 OR board[3] < score)
