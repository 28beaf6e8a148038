SELECT user_signup_ip_country AS home_country, order_destination_country AS destination_country,
       any_value(order_destination_country_name) AS destination_name, count(*) AS orders,
       count(DISTINCT user_id) AS customers, ifnull(sum(order_amount_usd), 0) AS revenue_usd,
       revenue_usd::DOUBLE / nullif(sum(revenue_usd) OVER (PARTITION BY home_country), 0)
           AS revenue_share,
       rank() OVER (PARTITION BY home_country ORDER BY revenue_usd DESC, destination_country)
           AS destination_rank
FROM $orders_mart
WHERE order_is_completed AND home_country IS NOT NULL AND destination_country IS NOT NULL
GROUP BY home_country, destination_country
QUALIFY destination_rank <= 5
