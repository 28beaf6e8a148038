WITH paid AS (FROM $orders_latest_status WHERE is_completed)
SELECT DISTINCT ON (b.order_id) b.order_id, user_id, a.order_id AS repeats_order_id,
       date_diff('microsecond', a.created_at, b.created_at) / 60e6 AS minutes_apart
FROM paid a JOIN paid b USING (user_id, esim_package, destination_country, currency, amount)
WHERE (a.created_at, a.order_id) < (b.created_at, b.order_id) AND minutes_apart <= 60
ORDER BY b.order_id, a.created_at DESC, a.order_id DESC
