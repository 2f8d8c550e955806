SELECT seq, topic, record_key,
    doc ->> 'name' AS name,
    TRY_CAST(doc ->> 'int_field' AS INTEGER) AS int_field,
    TRY_CAST(doc ->> 'double_field' AS DOUBLE) AS double_field
FROM {{checked_models}}
WHERE fits
