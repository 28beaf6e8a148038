SELECT o.order_id, o.currency AS order_currency, o.card_country AS order_card_country,
       (SELECT country_name FROM country_names WHERE country_code = o.card_country)
           AS order_card_country_name,
       o.destination_country AS order_destination_country,
       (SELECT country_name FROM country_names WHERE country_code = o.destination_country)
           AS order_destination_country_name,
       COLUMNS(o.* EXCLUDE (order_id, user_id, currency, card_country, destination_country, amount))
           AS "order_\0",
       o.user_id,
       COLUMNS(u.* EXCLUDE (user_id, created_at)) AS "user_signup_\0",
       (SELECT country_name FROM country_names WHERE country_code = u.ip_country)
           AS user_signup_ip_country_name,
       u.created_at AS user_signup_at,
       usd_rate, amount AS order_amount_local, $amount_in_usd AS order_amount_usd
FROM $orders_latest_status o
LEFT JOIN $stg_users u ON u.user_id = o.user_id
LEFT JOIN $stg_exchange_rates r ON r.currency = o.currency
