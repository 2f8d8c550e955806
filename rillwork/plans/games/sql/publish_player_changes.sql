WITH traced AS (
    SELECT *, coalesce(NOT lag(tombstone) OVER by_key, false) AS was_present, lag(name) OVER by_key AS name_before
    FROM players
    WHERE player_id IS NOT NULL
    WINDOW by_key AS (PARTITION BY player_id ORDER BY seq)
)
SELECT seq, player_id,
    CASE WHEN tombstone THEN 'delete' WHEN was_present THEN 'update' ELSE 'insert' END AS change_type,
    CASE WHEN was_present THEN name_before END AS old_name,
    CASE WHEN NOT tombstone THEN name END AS new_name
FROM traced
