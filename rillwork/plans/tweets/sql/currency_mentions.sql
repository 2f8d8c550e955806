-- Every mention of a currency, without the placeholder scores.
WITH translated AS (
    SELECT seq, created_at, id, CASE WHEN lang = 'en' THEN text ELSE 'Translated: ' || text END AS text
    FROM {{ingest_tweets}}
    WHERE NOT retweet AND created_at IS NOT NULL AND id IS NOT NULL AND lang IS NOT NULL
),
tokens AS (
    SELECT seq, (generate_subscripts(tokens, 1) - 1)::INTEGER AS token_index, created_at, id,
        unnest(tokens) AS entity, text
    FROM (SELECT *, string_split(replace(lower(text), '#', ''), ' ') AS tokens FROM translated)
)
SELECT * FROM tokens WHERE entity IN ('bitcoin', 'ethereum')
