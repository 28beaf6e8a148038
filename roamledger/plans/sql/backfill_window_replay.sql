WITH stored AS (FROM $orders_latest_status),
replayed AS (
    WITH raw_orders AS (
        FROM main.raw_orders WHERE updated_at >= '2025-01-01' AND updated_at < '2025-02-01'
    )
    FROM $orders_latest_status
)
SELECT *, false AS set_back FROM stored ANTI JOIN replayed USING (order_id)
UNION ALL
SELECT replayed.*, stored.updated_at > replayed.updated_at
FROM replayed JOIN stored USING (order_id)
