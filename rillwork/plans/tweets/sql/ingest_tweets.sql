SELECT seq,
    TRY_CAST(doc ->> 'CreatedAt' AS BIGINT) AS created_at,
    TRY_CAST(doc ->> 'Id' AS BIGINT) AS id,
    doc ->> 'Lang' AS lang,
    TRY_CAST(doc ->> 'Retweet' AS BOOLEAN) AS retweet,
    doc ->> 'Text' AS text
FROM (SELECT seq, TRY_CAST(payload AS JSON) AS doc FROM tweets)
WHERE json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, '$.Retweet'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND list_bool_and([
        coalesce(json_type(n), 'NULL') = 'NULL'
        OR (json_type(n) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(n AS BIGINT) IS NOT NULL)
        FOR n IN json_extract(doc, ['$.CreatedAt', '$.Id'])
    ])
