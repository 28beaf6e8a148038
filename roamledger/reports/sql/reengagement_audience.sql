SELECT user_id, DATE '2026-01-01' - last_purchase_at::DATE AS days_since_purchase,
       acquisition_channel, total_purchases, total_revenue_usd, order_id AS last_order_id,
       order_esim_package AS last_package, order_destination_country_name AS last_destination_name
FROM $customers_mart JOIN $orders_mart USING (user_id)
WHERE days_since_purchase BETWEEN 30 AND 35 AND customer_purchase_number = total_purchases
