SELECT order_id, updated_at AS refunded_at, user_id, c.currency, amount, usd_rate,
       $amount_in_usd AS refund_usd
FROM (FROM $distinct_status_changes WHERE is_refunded) c
ASOF LEFT JOIN $rates_snapshot_history h ON h.currency = c.currency AND valid_from <= updated_at
