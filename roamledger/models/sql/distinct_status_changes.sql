SELECT DISTINCT * EXCLUDE (order_status_key) FROM $stg_orders
