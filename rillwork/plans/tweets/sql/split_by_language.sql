SELECT seq, 'language-split-' || CASE WHEN lang = 'en' THEN 'english' ELSE 'non-english' END AS branch, id, lang, text
FROM {{ingest_tweets}}
WHERE NOT retweet AND lang IS NOT NULL
