SELECT DISTINCT ON (order_id) * EXCLUDE (order_status_key)
FROM $stg_orders
ORDER BY order_id, updated_at DESC NULLS LAST
