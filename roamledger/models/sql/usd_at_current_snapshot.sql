SELECT order_id, currency, amount, usd_rate, valid_from AS rate_valid_from,
       $amount_in_usd AS amount_usd
FROM $orders_latest_status
LEFT JOIN (FROM $rates_snapshot_history WHERE valid_to IS NULL) USING (currency)
