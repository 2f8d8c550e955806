SELECT entity, date_trunc('hour', epoch_ms(t.created_at)) AS hour_start,
    count(*) AS mention_count,
    count(DISTINCT seq) AS tweet_count,
    count(DISTINCT seq) FILTER (lang <> 'en') AS non_english_count
FROM {{currency_mentions}} m JOIN {{ingest_tweets}} t USING (seq)
WHERE t.created_at BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
GROUP BY ALL
