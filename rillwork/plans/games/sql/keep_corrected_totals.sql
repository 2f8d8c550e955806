SELECT a.game_key, a.window_start,
    coalesce(sum(s.score) FILTER (a.verdict <> 'dropped'), 0)::BIGINT AS live_score,
    count(*) FILTER (a.verdict = 'dropped') AS late_count,
    coalesce(sum(s.score), 0)::BIGINT AS total_score
FROM {{classify_arrivals}} a JOIN game_scores s USING (seq)
WHERE a.game_key IS NOT NULL
GROUP BY ALL
