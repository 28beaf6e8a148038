WITH cells AS (
    SELECT *, {order_created_at__quarter: date_trunc('quarter', order_created_at)::DATE,
               user_signup_acquisition_channel: user_signup_acquisition_channel} AS cell
    FROM $orders_mart
    WHERE user_signup_platform IN ('ios', 'android') AND order_created_at >= '2025-01-01'
)
SELECT cell.*, total_orders, total_revenue_usd, revenue_per_customer, new_customer_rate
FROM $order_metrics_per_cell
