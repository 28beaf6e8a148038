SELECT order_id, o.currency, amount, created_at, usd_rate, valid_from AS rate_valid_from,
       $amount_in_usd AS amount_usd
FROM $orders_latest_status o
ASOF LEFT JOIN $rates_snapshot_history h ON h.currency = o.currency AND valid_from <= created_at
