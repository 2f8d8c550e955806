SELECT seq, (generate_subscripts(words, 1) - 1)::INTEGER AS word_index, record_key, unnest(words) AS name
FROM (SELECT seq, record_key, regexp_extract_all(name, '[^ \t\n\v\f\r]+') AS words FROM {{decoded_models}})
