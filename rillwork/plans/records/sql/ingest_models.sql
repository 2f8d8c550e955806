SELECT seq, record_key,
    payload IS NULL AS tombstone,
    doc ->> 'name' AS name,
    TRY_CAST(doc ->> 'int_field' AS INTEGER) AS int_field,
    TRY_CAST(doc ->> 'double_field' AS DOUBLE) AS double_field,
    TRY_CAST(doc ->> 'boolean_field' AS BOOLEAN) AS boolean_field,
    CASE WHEN (doc ->> 'my_enum_field') IN ('ONE', 'TWO', 'THREE') THEN doc ->> 'my_enum_field' END AS my_enum_field,
    TRY_CAST(doc -> 'string_list' AS VARCHAR[]) AS string_list,
    list_sort(map_entries(TRY_CAST(doc -> 'string_integer_map' AS MAP(VARCHAR, INTEGER)))) AS map_entries,
    json_transform(doc -> 'nested', '{"nested_text": "VARCHAR", "nested_int": "INTEGER"}') AS nested
FROM {{checked_models}}
WHERE fits OR payload IS NULL
