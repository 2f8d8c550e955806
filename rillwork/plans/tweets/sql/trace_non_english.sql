WITH decoded AS {{ingest_tweets}}
SELECT 'read' AS label, count(*) AS record_count FROM tweets
UNION ALL SELECT 'decoded', count(*) FROM decoded
UNION ALL SELECT 'original', count(*) FROM decoded WHERE NOT retweet
UNION ALL SELECT 'non-english', count(*) FROM decoded WHERE NOT retweet AND lang <> 'en'
