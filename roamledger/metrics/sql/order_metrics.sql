WITH cells AS (SELECT *, 0 AS cell FROM $orders_mart)
SELECT * EXCLUDE (cell) FROM $order_metrics_per_cell
