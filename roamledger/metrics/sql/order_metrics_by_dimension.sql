WITH cells AS (
    SELECT *, unnest([
        ['order_status', order_status],
        ['order_payment_method', order_payment_method],
        ['order_esim_package', order_esim_package],
        ['order_card_country_name', order_card_country_name],
        ['order_destination_country_name', order_destination_country_name],
        ['user_signup_platform', user_signup_platform],
        ['user_signup_acquisition_channel', user_signup_acquisition_channel],
        ['user_signup_ip_country_name', user_signup_ip_country_name],
        ['order_month', strftime(order_created_at, '%Y-%m')]
    ]) AS cell
    FROM $orders_mart
)
SELECT cell[1] AS dimension, cell[2] AS dimension_value, * EXCLUDE (cell)
FROM $order_metrics_per_cell
