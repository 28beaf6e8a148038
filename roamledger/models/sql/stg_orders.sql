WITH trimmed AS (
    SELECT order_id, user_id, amount, created_at, updated_at,
           regexp_replace(COLUMNS('currency|country|status|package'), $outer_white_space, '', 'g'),
           regexp_replace(replace(payment_method, ' ', '_'), $outer_white_space, '', 'g') AS method
    FROM raw_orders
)
SELECT md5(length(order_id) || ':' || order_id
           || coalesce(length(updated_at::VARCHAR) || ':' || updated_at, '-')) AS order_status_key,
       order_id, if(user_id = 'None', NULL, user_id) AS user_id,
       upper(COLUMNS('currency|country')),
       lower(method) AS payment_method, lower(status) AS status, esim_package,
       TRY_CAST(regexp_extract(esim_package, '([0-9]+)GB', 1) AS BIGINT) AS package_data_gigabytes,
       TRY_CAST(regexp_extract(esim_package, '([0-9]+) Days', 1) AS BIGINT)
           AS package_validity_days,
       esim_package = 'Unlimited' AS is_unlimited_package,
       lower(status) = 'completed' AS is_completed,
       lower(status) = 'refunded' AS is_refunded,
       lower(status) = 'failed' AS is_failed,
       TRY_CAST(amount::VARCHAR AS DECIMAL(29, 9)) AS amount, created_at, updated_at
FROM trimmed
