-- All customer metrics for each cell of a relation named cells, which holds customers.
SELECT cell, count(*) AS total_customers, sum(total_orders)::BIGINT AS sum_total_orders,
       sum(total_revenue_usd) AS sum_revenue_usd,
       avg(total_orders) AS avg_orders_per_customer,
       avg(total_purchases) AS avg_purchases_per_customer,
       avg(customer_lifetime_days) AS avg_customer_lifetime_days,
       avg(days_to_second_purchase) AS avg_days_to_second_purchase,
       count(*) FILTER (is_repeat_purchaser) AS repeat_purchasers,
       count(*) FILTER (has_repeat_within_90d) AS repeat_within_90d,
       count(*) FILTER (has_repeat_within_365d) AS repeat_within_365d,
       avg(is_repeat_purchaser::INT) AS repeat_purchaser_rate,
       avg(has_repeat_within_90d::INT) AS repeat_rate_90d,
       avg(has_repeat_within_365d::INT) AS repeat_rate_365d,
       avg(total_revenue_usd) AS avg_revenue_per_customer
FROM cells
GROUP BY cell
