SELECT record_key, count(*) AS record_count FROM {{decoded_models}} WHERE record_key IS NOT NULL GROUP BY ALL
