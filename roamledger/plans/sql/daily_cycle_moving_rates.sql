WITH orders AS (
    WITH raw_orders AS $log_after_last_day
    SELECT * EXCLUDE (usd_rate, order_amount_usd), order_amount_local AS amount,
           greatest(order_updated_at::DATE + 1, DATE '2025-12-29') + INTERVAL 8 HOURS AS run_at
    FROM $orders_enriched
), rates AS (
    SELECT DISTINCT currency, extracted_at,
           TRY_CAST(usd_rate::VARCHAR AS DECIMAL(18, 9)) AS usd_rate
    FROM rate_extracts
), timed AS (
    SELECT *, (SELECT max(extracted_at) FROM rates WHERE extracted_at <= run_at) AS rates_of
    FROM orders
)
SELECT timed.* EXCLUDE (amount, run_at, rates_of), usd_rate, $amount_in_usd AS order_amount_usd
FROM timed LEFT JOIN rates ON currency = order_currency AND extracted_at = rates_of
