SELECT esim_package, package_data_gigabytes, package_validity_days,
       CASE WHEN is_unlimited_package THEN 'unlimited'
            WHEN regexp_full_match(esim_package, '\d+GB - \d+ Days') THEN 'regular'
            WHEN esim_package != '' THEN 'unexpected' ELSE 'missing' END AS verdict,
       count(DISTINCT order_id) AS orders, min(updated_at) AS first_seen_at
FROM $stg_orders
GROUP BY ALL
