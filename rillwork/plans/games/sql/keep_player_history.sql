WITH instants AS (
    SELECT player_id, record_ts, tombstone, CASE WHEN NOT tombstone THEN name END AS name
    FROM {{players}}
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, record_ts ORDER BY seq DESC) = 1
), changes AS (
    SELECT * FROM instants
    WINDOW by_time AS (PARTITION BY player_id ORDER BY record_ts)
    QUALIFY tombstone <> lag(tombstone, 1, true) OVER by_time OR name IS DISTINCT FROM lag(name) OVER by_time
)
SELECT player_id, record_ts AS valid_from, lead(record_ts) OVER by_time AS valid_to, name,
    CASE lead(tombstone) OVER by_time WHEN true THEN 'delete' WHEN false THEN 'update' END AS ended_by
FROM changes
WINDOW by_time AS (PARTITION BY player_id ORDER BY record_ts)
QUALIFY NOT tombstone
