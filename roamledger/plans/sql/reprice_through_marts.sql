WITH earlier AS (
    WITH raw_exchange_rates AS (
        SELECT DISTINCT currency, usd_rate FROM rate_extracts
        WHERE extracted_at
            = (SELECT max(extracted_at) FROM rate_extracts WHERE extracted_at < '2025-12-01')
    )
    FROM $customers_mart
), orders AS (
    SELECT user_id, count(*) FILTER (repriced) AS repriced_orders,
           sum(order_amount_usd) FILTER (is_completed) AS revenue
    FROM $orders_latest_status JOIN $reprice_changed_rates USING (order_id)
    GROUP BY user_id
)
SELECT ifnull(t.user_id, m.user_id) AS user_id, ifnull(repriced_orders, 0) AS repriced_orders,
       ifnull(revenue, 0) AS orders_revenue_usd,
       t.total_revenue_usd AS totals_revenue_usd, t.total_refunded_usd AS totals_refunded_usd,
       m.total_revenue_usd AS mart_revenue_usd, m.total_refunded_usd AS mart_refunded_usd,
       earlier.total_revenue_usd AS previous_revenue_usd
FROM $customer_order_totals t
JOIN orders o ON o.user_id IS NOT DISTINCT FROM t.user_id
FULL JOIN $customers_mart m ON m.user_id = t.user_id
LEFT JOIN earlier ON earlier.user_id = m.user_id
