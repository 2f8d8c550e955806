-- For every row, find where an entry that it opened would leave. Then follow the openers from each key's first row.
WITH RECURSIVE clocked AS (
    SELECT *, max(record_ts) OVER (PARTITION BY log_partition ORDER BY seq) AS clock
    FROM {{player_counters}}
    WHERE player_id IS NOT NULL
),
candidates AS MATERIALIZED (
    SELECT o.log_partition, o.player_id, o.seq AS first_seq, min(later.seq) AS leaves_at
    FROM clocked o
    JOIN clocked later ON later.log_partition = o.log_partition
        AND later.seq >= o.seq AND later.clock >= o.record_ts + INTERVAL 30 SECOND
    GROUP BY ALL
),
linked AS MATERIALIZED (
    SELECT c.*, successor.seq AS next_seq
    FROM candidates c
    ASOF LEFT JOIN clocked successor ON successor.log_partition = c.log_partition
        AND successor.player_id = c.player_id AND c.leaves_at < successor.seq
),
entries AS (
    SELECT * FROM linked WHERE first_seq IN (SELECT min(seq) FROM clocked GROUP BY log_partition, player_id)
    UNION ALL
    SELECT linked.* FROM entries JOIN linked ON linked.first_seq = entries.next_seq
)
SELECT e.player_id, first_seq, max(seq) AS last_seq, last(counter ORDER BY seq) AS counter, count(*) AS update_count
FROM entries e
JOIN clocked c ON c.log_partition = e.log_partition AND c.player_id = e.player_id
    AND seq BETWEEN first_seq AND leaves_at
GROUP BY e.player_id, first_seq
