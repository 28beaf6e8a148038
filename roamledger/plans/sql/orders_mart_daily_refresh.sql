WITH runs AS (
              (WITH raw_orders AS $log_at_first_load SELECT 1 AS run, * FROM $orders_mart)
    UNION ALL (WITH raw_orders AS $log_after_catch_up SELECT 2, * FROM $orders_mart)
    UNION ALL (WITH raw_orders AS $log_after_last_day SELECT 3, * FROM $orders_mart)
), written AS (
    FROM runs WHERE run = 1
    UNION ALL FROM runs SEMI JOIN $changed_customers USING (run, user_id)
)
SELECT DISTINCT ON (order_id) * EXCLUDE (run) FROM written ORDER BY order_id, run DESC
