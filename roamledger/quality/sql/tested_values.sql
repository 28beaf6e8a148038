-- Every value of every tested column, with the identifier of its row.
WITH staged AS (FROM $stg_orders), orders AS (FROM $orders_mart),
totals AS (FROM $customer_order_totals), customers AS (FROM $customers_mart),
models(model, id, fields) AS (
              SELECT unnest(['raw_exchange_rates', 'stg_exchange_rates']), currency, to_json(t)
              FROM raw_exchange_rates t
    UNION ALL SELECT unnest(['raw_users', 'stg_users']), user_id, to_json(t) FROM raw_users t
    UNION ALL SELECT 'raw_orders', order_id, to_json({order_id: order_id, user_id: user_id})
              FROM raw_orders
    UNION ALL SELECT 'stg_orders', order_id, to_json(staged) FROM staged
    UNION ALL SELECT unnest(['orders_latest_status', 'orders_enriched', 'orders_numbered',
                             'orders_mart']), order_id, to_json(orders) FROM orders
    UNION ALL SELECT 'customer_order_totals', user_id, to_json(totals) FROM totals
    UNION ALL SELECT 'customers_mart', user_id, to_json(customers) FROM customers
)
SELECT model, column_name, test, id, fields ->> column_name AS value
FROM models JOIN $declared_tests USING (model)
