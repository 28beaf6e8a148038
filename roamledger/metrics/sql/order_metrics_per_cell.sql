-- All order metrics for each cell of a relation named cells, which holds rows of the orders mart.
SELECT cell, count(DISTINCT order_id) AS total_orders,
       sum(order_is_completed::INT)::BIGINT AS completed_orders,
       sum(order_is_refunded::INT)::BIGINT AS refunded_orders,
       sum(order_is_failed::INT)::BIGINT AS failed_orders,
       sum(is_first_purchase::INT)::BIGINT AS first_purchases,
       completed_orders + refunded_orders - first_purchases AS repeat_purchases,
       count(DISTINCT user_id) AS unique_customers,
       sum(earned) AS total_revenue_usd, avg(earned) AS average_order_value_usd,
       sum(earned) FILTER (is_first_purchase) AS new_customer_revenue_usd,
       sum(earned) FILTER (NOT is_first_purchase) AS repeat_customer_revenue_usd,
       avg(order_package_data_gigabytes) AS avg_package_data_gigabytes,
       avg(order_package_validity_days) AS avg_package_validity_days,
       avg(customer_purchase_number) AS avg_customer_purchase_number,
       avg(days_since_previous_purchase) AS avg_days_between_purchases,
       avg(customer_purchase_number) FILTER (age <= 90) AS avg_purchase_number_last_90d,
       avg(customer_purchase_number) FILTER (age <= 365) AS avg_purchase_number_last_365d,
       completed_orders / total_orders AS completion_rate,
       refunded_orders / total_orders AS refund_rate,
       failed_orders / total_orders AS failure_rate,
       total_revenue_usd::DOUBLE / nullif(unique_customers, 0) AS revenue_per_customer,
       first_purchases / nullif(completed_orders + refunded_orders, 0) AS new_customer_rate
FROM (SELECT *, if(order_is_completed, order_amount_usd, NULL) AS earned,
             DATE '2026-01-01' - order_created_at::DATE AS age
      FROM cells)
GROUP BY cell
