SELECT order_created_at::DATE AS order_date, count(*) AS orders,
       count(*) FILTER (order_is_completed) AS completed_orders,
       count(*) FILTER (order_is_refunded) AS refunded_orders,
       count(*) FILTER (order_is_failed) AS failed_orders,
       ifnull(sum(order_amount_usd) FILTER (order_is_completed), 0) AS revenue_usd,
       ifnull(sum(order_amount_usd) FILTER (order_is_refunded), 0) AS refunded_usd
FROM $orders_enriched
GROUP BY ALL
