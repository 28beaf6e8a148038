WITH accepted AS MATERIALIZED (
    SELECT DISTINCT * FROM raw_orders o
    ANTI JOIN $orders_quarantine q
        ON q.order_id = o.order_id AND q.updated_at IS NOT DISTINCT FROM o.updated_at
)
SELECT 'raw' AS build, * FROM $gated_build
UNION ALL
(WITH raw_orders AS (FROM accepted) SELECT 'screened', * FROM $gated_build)
