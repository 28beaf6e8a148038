WITH months AS (
    SELECT payment_method, date_trunc('month', created_at)::DATE AS order_month, count(*) AS orders,
           count(*) - count(card_country) AS null_orders,
           avg((card_country IS NULL)::INT) AS null_rate
    FROM $orders_latest_status
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       max(other.null_rate) FILTER (other.order_month + INTERVAL 1 MONTH = m.order_month)
           AS previous_null_rate,
       sum(other.null_orders) / sum(other.orders) AS method_null_rate
FROM months m JOIN months other ON other.payment_method IS NOT DISTINCT FROM m.payment_method
GROUP BY ALL
