SELECT seq, topic,
    NOT keyed OR bar > 0 AS accepted,
    CASE WHEN keyed AND bar > 0 THEN left(line, bar - 1) END AS record_key,
    CASE WHEN NOT keyed THEN line WHEN bar > 0 THEN substr(line, bar + 1) END AS payload
FROM (
    SELECT *, topic IN ('players', 'products', 'pulse-events', 'body-temp-events') AS keyed, strpos(line, '|') AS bar
    FROM topic_lines
)
