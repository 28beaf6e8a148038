WITH cells AS (
    SELECT *, platform AS cell FROM $customers_mart
    WHERE signup_at >= '2025-01-01' AND signup_at < '2025-04-01'
)
SELECT cell AS platform, * EXCLUDE (cell) FROM $customer_metrics_per_cell
