SELECT seq, word_index, lower(name) AS record_key, name FROM {{split_names}}
