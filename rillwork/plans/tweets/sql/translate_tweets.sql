SELECT seq, id, lang, lang <> 'en' AS translated,
    CASE WHEN lang = 'en' THEN text ELSE 'Translated: ' || text END AS text
FROM {{ingest_tweets}}
WHERE lang IS NOT NULL AND text IS NOT NULL
