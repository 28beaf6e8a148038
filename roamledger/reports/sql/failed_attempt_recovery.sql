WITH orders AS (FROM $orders_mart WHERE user_id IS NOT NULL)
SELECT f.order_id, f.user_id, p.order_id AS next_purchase_id,
       p.customer_attempt_number - f.customer_attempt_number AS attempts_needed,
       date_diff('microsecond', f.order_created_at, p.order_created_at) / 60e6
           AS minutes_to_purchase,
       CASE WHEN p.order_id IS NOT NULL
            THEN f.order_payment_method IS DISTINCT
            FROM p.order_payment_method END AS switched_method
FROM (FROM orders WHERE order_is_failed) f
ASOF LEFT JOIN (FROM orders WHERE NOT order_is_failed) p
    ON p.user_id = f.user_id AND f.customer_attempt_number < p.customer_attempt_number
