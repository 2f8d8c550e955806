SELECT * EXCLUDE (seq) FROM {{publish_customer_summaries}} QUALIFY seq = max(seq) OVER (PARTITION BY customer_id)
