WITH orders AS (FROM $orders_mart)
SELECT a.user_id, a.order_esim_package AS from_package, b.order_esim_package AS to_package,
       a.order_destination_country AS origin, b.order_destination_country AS destination,
       b.days_since_previous_purchase AS wait
FROM orders a
JOIN orders b
    ON b.user_id = a.user_id AND b.customer_purchase_number = a.customer_purchase_number + 1
