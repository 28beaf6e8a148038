WITH orders AS (SELECT *, order_created_at::DATE AS placed FROM $orders_mart),
days AS (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM orders
), trailing_year AS (
    SELECT *, as_of_date - placed < 90 AS recent
    FROM days LEFT JOIN orders ON placed BETWEEN as_of_date - 364 AND as_of_date
)
SELECT as_of_date, avg(customer_purchase_number) FILTER (recent) AS avg_purchase_number_last_90d,
       avg(customer_purchase_number) AS avg_purchase_number_last_365d,
       count(*) FILTER (recent) AS orders_last_90d,
       count(DISTINCT user_id) FILTER (recent) AS unique_customers_last_90d,
       ifnull(sum(order_amount_usd) FILTER (recent AND order_is_completed), 0)
           AS revenue_last_90d_usd
FROM trailing_year
GROUP BY as_of_date
