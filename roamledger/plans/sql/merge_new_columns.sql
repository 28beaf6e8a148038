WITH first_load AS (WITH raw_orders AS $log_at_first_load FROM $orders_latest_status)
SELECT order_id, m.user_id, m.status, m.amount, first_load.card_country, m.created_at, m.updated_at,
       if(m.updated_at >= '2025-12-01', m.package_data_gigabytes, NULL) AS package_data_gigabytes,
       if(m.updated_at >= '2025-12-01', m.package_validity_days, NULL) AS package_validity_days
FROM $latest_status_merge m LEFT JOIN first_load USING (order_id)
