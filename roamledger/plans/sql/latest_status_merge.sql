WITH raw_orders AS $log_after_last_day
FROM $orders_latest_status
