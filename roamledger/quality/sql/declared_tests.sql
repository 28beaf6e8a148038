WITH targets AS (
    SELECT unnest(tests) AS test, names FROM (VALUES
        (['unique', 'not_null'],
         ['raw_exchange_rates.currency', 'stg_exchange_rates.currency', 'raw_users.user_id',
          'stg_users.user_id', 'customer_order_totals.user_id', 'customers_mart.user_id',
          'stg_orders.order_status_key', 'orders_latest_status.order_id',
          'orders_enriched.order_id', 'orders_numbered.order_id', 'orders_mart.order_id']),
        (['not_null'],
         ['raw_exchange_rates.usd_rate', 'raw_users.created_at', 'raw_orders.order_id',
          'raw_orders.user_id', 'stg_orders.order_id', 'orders_numbered.user_id',
          'customers_mart.is_repeat_purchaser', 'customers_mart.has_repeat_within_90d',
          'customers_mart.has_repeat_within_365d']),
        (['not_null', 'relationships'],
         ['stg_orders.user_id', 'orders_latest_status.user_id', 'orders_enriched.user_id',
          'orders_mart.user_id']),
        (['relationships'], ['customer_order_totals.user_id']),
        (['accepted_values'], ['stg_orders.status', 'orders_mart.order_status']),
        (['minimum'],
         ['orders_enriched.order_amount_usd', 'orders_numbered.customer_attempt_number',
          'customer_order_totals.total_revenue_usd',
          'customer_order_totals.days_to_second_purchase',
          'customers_mart.total_orders', 'customers_mart.customer_lifetime_days'])
    ) t(tests, names)
)
SELECT split_part(name, '.', 1) AS model, split_part(name, '.', 2) AS column_name, test,
       if(test = 'relationships' OR name = 'stg_orders.user_id', 'warn', 'error') AS severity
FROM (SELECT test, unnest(names) AS name FROM targets)
