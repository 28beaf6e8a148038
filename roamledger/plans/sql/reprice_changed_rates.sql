WITH earlier AS (
    WITH raw_exchange_rates AS (
        SELECT DISTINCT currency, usd_rate FROM rate_extracts
        WHERE extracted_at
            = (SELECT max(extracted_at) FROM rate_extracts WHERE extracted_at < '2025-12-01')
    )
    FROM $orders_enriched
)
SELECT order_id, e.order_currency, e.usd_rate, e.order_amount_usd,
       earlier.order_amount_usd AS previous_amount_usd,
       e.usd_rate IS DISTINCT FROM earlier.usd_rate AS repriced
FROM $orders_enriched e JOIN earlier USING (order_id)
