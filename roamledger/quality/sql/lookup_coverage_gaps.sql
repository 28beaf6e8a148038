WITH uses AS (
    SELECT user_id, order_created_at, unnest([
        {lookup: 'currency', code: order_currency,
         problem: CASE WHEN usd_rate IS NULL THEN 'missing' WHEN usd_rate = 0 THEN 'zero_rate' END},
        {lookup: 'card_country', code: order_card_country,
         problem: if(order_card_country_name IS NULL, 'missing', NULL)},
        {lookup: 'destination_country', code: order_destination_country,
         problem: if(order_destination_country_name IS NULL, 'missing', NULL)},
        {lookup: 'ip_country', code: user_signup_ip_country,
         problem: if(user_signup_ip_country_name IS NULL, 'missing', NULL)}
    ], recursive := true)
    FROM $orders_enriched
)
SELECT lookup, code, problem, count(*) AS orders, count(DISTINCT user_id) AS customers,
       max(order_created_at) AS last_order_at
FROM uses
WHERE code IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
