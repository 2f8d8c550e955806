-- DuckDB upper-cases letter by letter, while Unicode turns the sharp s into two letters.
SELECT seq, record_key, upper(replace(name, 'ß', 'ss')) AS name, int_field::BIGINT * 2 AS int_field
FROM {{decoded_models}}
