SELECT date_trunc('month', created_at)::DATE AS order_month, currency, count(*) AS orders,
       count(amount_usd - order_amount_usd) AS priced_orders,
       ifnull(sum(amount_usd) FILTER (order_amount_usd IS NOT NULL), 0) AS historical_usd,
       ifnull(sum(order_amount_usd) FILTER (amount_usd IS NOT NULL), 0) AS current_usd,
       ifnull(sum(order_amount_usd - amount_usd), 0) AS difference_usd
FROM $usd_at_order_time JOIN $orders_enriched USING (order_id)
WHERE order_is_completed
GROUP BY ALL
