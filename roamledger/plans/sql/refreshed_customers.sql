-- The customers mart after the scheduled runs, given a relation named changed(run, user_id).
WITH runs AS (
              (WITH raw_orders AS $log_at_first_load SELECT 1 AS run, * FROM $customers_mart)
    UNION ALL (WITH raw_orders AS $log_after_catch_up SELECT 2, * FROM $customers_mart)
    UNION ALL (WITH raw_orders AS $log_after_last_day SELECT 3, * FROM $customers_mart)
), written AS (
    FROM runs WHERE run = 1 AND (signup_at >= '2025-12-01') IS NOT TRUE
    UNION ALL FROM runs SEMI JOIN changed USING (run, user_id)
)
SELECT DISTINCT ON (user_id) * EXCLUDE (run) FROM written ORDER BY user_id, run DESC
