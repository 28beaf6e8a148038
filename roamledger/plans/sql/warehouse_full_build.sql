WITH orders AS (SELECT order_id AS id FROM $orders_latest_status),
keys AS (
              SELECT 'country_names' AS model, country_code AS id FROM country_names
    UNION ALL SELECT 'rates_snapshot', currency FROM raw_exchange_rates
    UNION ALL SELECT 'stg_orders', order_id FROM raw_orders
    UNION ALL SELECT 'stg_users', user_id FROM raw_users
    UNION ALL SELECT 'stg_exchange_rates', currency FROM raw_exchange_rates
    UNION ALL SELECT 'orders_latest_status', id FROM orders
    UNION ALL SELECT 'orders_enriched', id FROM orders
    UNION ALL SELECT 'orders_numbered', id FROM orders
    UNION ALL SELECT 'customer_order_totals', user_id FROM $customer_order_totals
    UNION ALL SELECT 'orders_mart', id FROM orders
    UNION ALL SELECT 'customers_mart', user_id FROM raw_users
), models AS (
    SELECT layer, unnest(names) AS model
    FROM (VALUES ('raw', ['country_names']),
                 ('snapshots', ['rates_snapshot']),
                 ('staging', ['stg_orders', 'stg_users', 'stg_exchange_rates']),
                 ('intermediate', ['orders_latest_status', 'orders_enriched', 'orders_numbered',
                                   'customer_order_totals']),
                 ('marts', ['orders_mart', 'customers_mart'])) t(layer, names)
)
SELECT model, layer, layer != 'staging' AND model != 'orders_mart' AS is_stored,
       count(keys.model) AS row_count, count(DISTINCT id) AS distinct_keys
FROM models LEFT JOIN keys USING (model)
GROUP BY ALL
