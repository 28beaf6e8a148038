-- What the rows of both marts show of users and countries, and each whole row as text.
SELECT 'orders' AS mart, order_id AS row_key, user_signup_platform AS platform,
       user_signup_acquisition_channel AS acquisition_channel,
       user_signup_ip_country_name AS ip_country_name, user_signup_at AS signup_at,
       order_card_country_name, order_destination_country_name, NULL::BIGINT AS total_orders,
       o::VARCHAR AS whole
FROM $orders_mart o
UNION ALL
SELECT 'customers', user_id, platform, acquisition_channel, ip_country_name, signup_at, NULL, NULL,
       total_orders, c::VARCHAR
FROM $customers_mart c
