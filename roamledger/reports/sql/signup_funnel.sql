SELECT date_trunc('month', signup_at)::DATE AS signup_month, acquisition_channel,
       count(*) AS signups,
       count(*) FILTER (total_orders > 0) AS attempted,
       count(*) FILTER (total_purchases > 0) AS purchased,
       count(*) FILTER (total_purchases > 1) AS repeated,
       count(*) FILTER (order_is_failed) AS first_attempt_failed,
       count(*) FILTER (order_is_failed AND total_purchases > 0) AS recovered,
       avg((total_purchases > 0)::INT) AS purchase_rate
FROM $customers_mart LEFT JOIN (FROM $orders_mart WHERE is_first_attempt) USING (user_id)
GROUP BY ALL
