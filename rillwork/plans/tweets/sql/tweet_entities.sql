-- Every token of every tweet, without the placeholder scores.
SELECT seq, (generate_subscripts(tokens, 1) - 1)::INTEGER AS token_index, created_at, id, unnest(tokens) AS entity
FROM (SELECT *, string_split(replace(lower(text), '#', ''), ' ') AS tokens FROM {{ingest_tweets}})
WHERE created_at IS NOT NULL AND id IS NOT NULL
