WITH parsed AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM {{load_topics}}),
named AS (
    SELECT topic, record_key, doc ->> 'name' AS name
    FROM parsed
    WHERE topic IN ('players', 'products') AND record_key <> '' AND (
        payload = ''
        OR json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    )
    QUALIFY seq = max(seq) OVER (PARTITION BY topic, record_key) AND payload <> ''
),
scores AS (
    SELECT seq,
        TRY_CAST(doc ->> 'player_id' AS BIGINT) AS player_id,
        TRY_CAST(doc ->> 'product_id' AS BIGINT) AS product_id,
        TRY_CAST(doc ->> 'score' AS DOUBLE) AS score
    FROM parsed
    WHERE topic = 'score-events'
        AND json_type(doc, '$.player_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(doc, '$.product_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(doc, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
firsts AS (
    SELECT product_id, score, player_id, p.name AS player_name, g.name AS game_name
    FROM scores
    JOIN named p ON p.topic = 'players' AND p.record_key = player_id::VARCHAR
    JOIN named g ON g.topic = 'products' AND g.record_key = product_id::VARCHAR
    QUALIFY seq = min(seq) OVER (PARTITION BY product_id, score)
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY score DESC))::INTEGER AS place,
    score, player_id, player_name, game_name
FROM firsts
QUALIFY place <= 3
