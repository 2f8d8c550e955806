SELECT * FROM {{moving_average_scores}}
QUALIFY window_end < max(window_start) OVER ()
