SELECT seq, group_key,
    first_value(name) OVER so_far AS name,
    CASE WHEN count(*) OVER so_far = 1 THEN double_field ELSE sum(coalesce(double_field, 0)) OVER so_far END AS total
FROM (SELECT *, coalesce(name, 'UNKNOWN') AS group_key FROM {{decoded_models}})
WINDOW so_far AS (PARTITION BY group_key ORDER BY seq)
