SELECT seq, record_key,
    TRY_CAST(int_field::BIGINT * 2 AS INTEGER) AS doubled,
    CASE WHEN int_field IS NULL THEN 'null_operand' WHEN doubled IS NULL THEN 'overflow' END AS error
FROM {{decoded_models}}
