SELECT seq,
    CASE
        WHEN regexp_matches(record_key, '[^\pZ\t\n\v\f\r\x1c-\x1f]|[\x{a0}\x{2007}\x{202f}]') THEN record_key
        ELSE 'unknown-country'
    END AS destination,
    record_key, name
FROM {{decoded_models}}
