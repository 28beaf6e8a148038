WITH cells AS (
    SELECT *, {
        channel: if(subset & 1, NULL, user_signup_acquisition_channel),
        platform: if(subset & 2, NULL, user_signup_platform),
        payment_method: if(subset & 4, NULL, order_payment_method),
        all_channels: subset & 1 > 0, all_platforms: subset & 2 > 0, all_methods: subset & 4 > 0
    } AS cell
    FROM (SELECT *, unnest(range(8)) AS subset FROM $orders_mart)
)
SELECT cell.*, total_orders, unique_customers, total_revenue_usd, revenue_per_customer,
       COLUMNS('_rate')
FROM $order_metrics_per_cell
