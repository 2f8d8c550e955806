SELECT * FROM {{order_events}} WHERE NOT tombstone AND order_id IS NOT NULL
