SELECT product_id, name
FROM products
WHERE product_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY product_id) AND NOT tombstone
