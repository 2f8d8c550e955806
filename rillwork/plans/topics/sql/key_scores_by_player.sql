SELECT player_id::VARCHAR AS record_key, count(*) AS record_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM score_events
WHERE player_id IS NOT NULL
GROUP BY ALL
