SELECT seq, topic AS source_topic, record_key, name, int_field, double_field
FROM {{decoded_models}}
WHERE topic IN ('input-topic-1', 'input-topic-2')
