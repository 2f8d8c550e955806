SELECT seq, record_key || '_enriched' AS record_key, 'enriched-data' AS name,
    int_field + double_field AS some_enriched_data
FROM {{decoded_models}}
