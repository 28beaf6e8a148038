SELECT order_id, o.currency, o.amount, amount_usd AS charged_usd, refund_usd AS refunded_usd,
       amount_usd - refund_usd AS fx_gain_usd,
       updated_at::DATE - o.created_at::DATE AS days_to_refund
FROM $orders_latest_status o
JOIN $usd_at_order_time USING (order_id)
JOIN $refunds_in_usd USING (order_id)
WHERE refunded_at IS NOT DISTINCT FROM updated_at
