SELECT order_id, order_amount_usd, order_status, order_created_at, order_destination_country_name
FROM $orders_mart
WHERE order_status = 'completed'
