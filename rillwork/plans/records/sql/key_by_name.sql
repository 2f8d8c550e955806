SELECT seq, coalesce(nullif(name, ''), 'UNKNOWN') AS record_key, m.record_key AS old_key, name
FROM {{decoded_models}} m
