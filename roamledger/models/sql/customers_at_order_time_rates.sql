WITH money AS (
    SELECT user_id, sum(amount_usd) FILTER (is_completed) AS earned,
           sum(amount_usd) FILTER (is_refunded) AS paid_back
    FROM $orders_latest_status JOIN $usd_at_order_time USING (order_id)
    GROUP BY user_id
)
SELECT c.* REPLACE (ifnull(earned, 0) AS total_revenue_usd,
           ifnull(paid_back, 0) AS total_refunded_usd)
FROM $customers_mart c LEFT JOIN money USING (user_id)
