SELECT DISTINCT user_id, user_signup_platform, user_signup_acquisition_channel,
       user_signup_ip_country_name
FROM $orders_enriched
WHERE user_id IS NOT NULL
