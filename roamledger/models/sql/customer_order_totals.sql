SELECT * EXCLUDE (purchase_days), purchase_days[2] - purchase_days[1] AS days_to_second_purchase
FROM (
    SELECT user_id, count(*) AS total_orders,
           count(*) FILTER (order_is_completed) AS completed_orders,
           count(*) FILTER (order_is_refunded) AS refunded_orders,
           count(*) FILTER (order_is_failed) AS failed_orders,
           count(*) FILTER (NOT order_is_failed) AS total_purchases,
           sum(if(order_is_completed, order_amount_usd, 0)) AS total_revenue_usd,
           sum(if(order_is_refunded, order_amount_usd, 0)) AS total_refunded_usd,
           min(order_created_at) AS first_order_at, max(order_created_at) AS last_order_at,
           min(order_created_at) FILTER (NOT order_is_failed) AS first_purchase_at,
           max(order_created_at) FILTER (NOT order_is_failed) AS last_purchase_at,
           max(order_updated_at) AS last_order_updated_at,
           list(order_created_at::DATE ORDER BY order_created_at NULLS FIRST)
               FILTER (NOT order_is_failed) AS purchase_days
    FROM $orders_enriched
    GROUP BY user_id
)
