-- The customers that the second and the third scheduled run recompute.
(WITH raw_orders AS $log_after_catch_up
 SELECT 2 AS run, user_id FROM $orders_latest_status WHERE updated_at >= '2025-12-01')
UNION
(WITH raw_orders AS $log_after_last_day
 SELECT 3 AS run, user_id FROM $orders_latest_status WHERE updated_at >= '2025-12-31')
