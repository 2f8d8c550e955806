SELECT seq,
    'output-topic-' || CASE
        WHEN regexp_matches(name, '[\n\r\x{85}\x{2028}\x{2029}]') THEN 'default'
        WHEN name[1] BETWEEN 'A' AND 'Z' THEN 'uppercase'
        WHEN name[1] BETWEEN 'a' AND 'z' THEN 'lowercase'
        ELSE 'default'
    END AS destination,
    record_key, name
FROM {{decoded_models}}
