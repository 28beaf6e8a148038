WITH cells AS (
    SELECT *, {order_month: date_trunc('month', order_created_at)::DATE,
               payment_group: payment_group} AS cell
    FROM $orders_mart LEFT JOIN payment_groups ON payment_method = order_payment_method
)
SELECT cell.*, total_orders, total_revenue_usd, failure_rate, refund_rate,
       total_orders / sum(total_orders) OVER (PARTITION BY cell.order_month) AS share_of_month
FROM $order_metrics_per_cell
