WITH versions AS (SELECT * FROM players QUALIFY seq = max(seq) OVER (PARTITION BY player_id, record_ts))
SELECT s.seq, s.player_id, s.score,
    coalesce(NOT v.tombstone, false) AS matched,
    CASE WHEN NOT v.tombstone THEN v.seq END AS player_seq,
    CASE WHEN NOT v.tombstone THEN v.name END AS player_name
FROM score_events s ASOF LEFT JOIN versions v ON v.player_id = s.player_id AND s.record_ts >= v.record_ts
