WITH parsed AS (
    SELECT *, CASE WHEN json_valid(props) THEN props::JSON END AS document FROM events
), records AS (
    SELECT 'events' AS topic, event_type AS record_key, event_id AS position, props IS NULL AS tombstone,
        TRY_CAST(document ->> 'k' AS BIGINT) AS number, number::VARCHAR AS value
    FROM parsed
    WHERE props IS NULL OR json_type(document) = 'OBJECT' AND (
        coalesce(json_type(document, 'k'), 'NULL') = 'NULL'
        OR json_type(document, 'k') IN ('BIGINT', 'UBIGINT') AND number IS NOT NULL
    )
    UNION ALL
    SELECT 'orders', o_custkey::VARCHAR, o_orderkey, o_orderstatus IS NULL, NULL, o_orderstatus FROM orders
)
SELECT topic, record_key, position AS last_offset, value AS current_value,
    count(*) OVER (PARTITION BY topic, record_key) AS update_count
FROM records
WHERE record_key IS NOT NULL
QUALIFY NOT tombstone AND row_number() OVER (
    PARTITION BY topic, record_key ORDER BY position DESC, tombstone DESC, number DESC NULLS LAST
) = 1
