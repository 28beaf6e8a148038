WITH sums AS (
    SELECT count(*) FILTER (customer_purchase_number = 1) AS firsts,
           count(customer_purchase_number) AS purchases,
           ifnull(sum(order_amount_usd) FILTER (order_is_completed AND is_first_purchase), 0)
               AS won,
           ifnull(sum(order_amount_usd) FILTER (order_is_completed), 0) AS revenue
    FROM $orders_mart
)
SELECT firsts AS first_purchases, purchases - firsts AS repeat_purchases,
       ((2000 * firsts + purchases) // nullif(2 * purchases, 0) * 0.1)::DECIMAL(18, 1)
           AS new_customer_rate_pct,
       round(won, 2) AS new_customer_revenue_usd,
       round(revenue - won, 2) AS repeat_customer_revenue_usd,
       (100 * (revenue - won)::DOUBLE / nullif(revenue, 0))::DECIMAL(18, 1)
           AS repeat_revenue_share_pct
FROM sums
