WITH cells AS (SELECT *, 0 AS cell FROM $customers_mart)
SELECT * EXCLUDE (cell) FROM $customer_metrics_per_cell
