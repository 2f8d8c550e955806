WITH tokens AS (SELECT seq, unnest(string_split(lower(text), ' ')) AS token FROM {{ingest_tweets}} WHERE NOT retweet),
uses AS (
    SELECT seq, replace(token, '#', '') AS hashtag,
        date_trunc('hour', record_ts) - to_hours(unnest(range(6))) AS window_start
    FROM tokens JOIN {{tweets}} USING (seq)
    WHERE starts_with(token, '#')
),
counts AS (SELECT window_start, hashtag, count(DISTINCT seq) AS tweet_count FROM uses WHERE hashtag <> '' GROUP BY ALL)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY tweet_count DESC, hashtag))::INTEGER AS place,
    hashtag, tweet_count
FROM counts
QUALIFY place <= 3
