SELECT seq, record_key,
    CASE WHEN payload IS NULL THEN 'tombstone' WHEN fits THEN 'ok' ELSE 'corrupt' END AS outcome,
    CASE WHEN NOT fits THEN payload END AS bad_payload
FROM {{checked_models}}
