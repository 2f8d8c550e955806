-- Every record with its parsed payload, and whether that fits the model schema.
WITH parsed AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM model_records),
numbers AS (
    SELECT *, list_concat(
        [doc -> 'int_field', doc -> '$.nested.nested_int'], json_extract(doc, '$.string_integer_map.*')
    ) AS integers
    FROM parsed
)
SELECT * EXCLUDE (integers), coalesce(
    json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, '$.double_field'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(doc, '$.boolean_field'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce(json_type(doc, '$.string_list'), 'NULL') IN ('NULL', 'ARRAY')
    AND coalesce(json_type(doc, '$.string_integer_map'), 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(doc, '$.nested'), 'NULL') IN ('NULL', 'OBJECT')
    AND list_bool_and([
        coalesce(json_type(n), 'NULL') = 'NULL'
        OR (json_type(n) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(n AS INTEGER) IS NOT NULL)
        FOR n IN integers
    ]),
    false
) AS fits
FROM numbers
