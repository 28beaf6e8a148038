WITH channels AS (
    SELECT user_signup_acquisition_channel AS channel, count(DISTINCT user_id) AS customers,
           count(*) FILTER (customer_purchase_number = 1) AS first_purchases,
           count(*) FILTER (customer_purchase_number > 1) AS repeat_purchases,
           count(customer_purchase_number) AS purchases,
           ((2000 * repeat_purchases + purchases) // nullif(2 * purchases, 0) * 0.1)::DECIMAL(18, 1)
               AS repeat_purchase_pct,
           round(ifnull(sum(order_amount_usd) FILTER (order_is_completed), 0), 2)
               AS total_revenue_usd
    FROM $orders_mart
    WHERE channel IS NOT NULL
    GROUP BY channel
)
SELECT * EXCLUDE (purchases),
       100 * sum(repeat_purchases) OVER () / nullif(sum(purchases) OVER (), 0)
           AS overall_repeat_pct,
       ifnull(repeat_purchase_pct >= overall_repeat_pct, false) AS at_or_above_overall,
       rank() OVER (ORDER BY total_revenue_usd DESC, channel) AS revenue_rank
FROM channels
