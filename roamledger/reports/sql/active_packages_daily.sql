WITH packages AS (
    SELECT user_id, destination_country, created_at::DATE AS starts,
           least(package_validity_days, max(created_at::DATE) OVER () - starts + 1) AS lasts
    FROM $orders_latest_status
    WHERE is_completed AND created_at IS NOT NULL AND package_validity_days > 0
)
SELECT starts + age::INT AS active_date, destination_country, count(*) AS active_packages,
       count(DISTINCT user_id) AS active_customers, count(*) FILTER (age = 0) AS started_packages
FROM (SELECT *, unnest(range(lasts)) AS age FROM packages)
GROUP BY ALL
