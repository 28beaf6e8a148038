WITH latest AS (SELECT is_completed::INT, is_refunded::INT FROM $latest_status_merge),
counted(model, completed, refunded) AS (
              SELECT 'orders_latest_status', * FROM latest
    UNION ALL SELECT 'orders_enriched', * FROM latest
    UNION ALL SELECT 'orders_numbered', order_is_completed::INT, order_is_refunded::INT
              FROM $orders_mart_daily_refresh
    UNION ALL SELECT 'customer_order_totals', completed_orders, refunded_orders
              FROM $customer_totals_merge
    UNION ALL SELECT 'customers_mart', completed_orders, refunded_orders
              FROM $customers_mart_daily_refresh
)
SELECT model, count(*) AS row_count, ifnull(sum(completed), 0)::BIGINT AS completed_orders,
       ifnull(sum(refunded), 0)::BIGINT AS refunded_orders
FROM counted
GROUP BY model
