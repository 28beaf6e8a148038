WITH purchases AS (
    SELECT user_id, acquisition_cohort_month::DATE AS cohort_month, order_created_at,
           date_diff('month', cohort_month, order_created_at) AS months_since,
           if(order_is_completed, order_amount_usd, 0) AS earned
    FROM $orders_mart JOIN $customers_mart USING (user_id)
    WHERE NOT order_is_failed AND order_created_at IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month,
               (SELECT max(order_created_at) FROM purchases)))) AS months_since
    FROM purchases
    GROUP BY cohort_month
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT user_id) AS active_customers,
       active_customers / cohort_size AS retention, ifnull(sum(earned), 0) AS revenue_usd,
       (sum(revenue_usd) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE
           / cohort_size AS cumulative_revenue_per_customer
FROM grid LEFT JOIN purchases USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
