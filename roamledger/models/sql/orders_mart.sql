WITH attempts AS (FROM $orders_enriched),
purchases AS (
    SELECT order_id, count(*) OVER history AS n, lag(order_created_at) OVER history AS previous_at,
           min(order_created_at) OVER (PARTITION BY user_id) AS first_at
    FROM attempts
    WHERE NOT order_is_failed
    WINDOW history AS (PARTITION BY user_id ORDER BY order_created_at NULLS FIRST, order_id)
)
SELECT attempts.* EXCLUDE (usd_rate),
       1 + count(*) OVER earlier AS customer_attempt_number,
       customer_attempt_number = 1 AS is_first_attempt,
       n AS customer_purchase_number, n = 1 AS is_first_purchase,
       previous_at AS previous_purchase_at,
       order_created_at::DATE - previous_at::DATE AS days_since_previous_purchase,
       first_at AS customer_first_purchase_at,
       order_created_at::DATE - first_at::DATE AS days_since_first_purchase,
       count(*) FILTER (order_is_completed) OVER earlier AS customer_prior_completions,
       count(*) FILTER (order_is_refunded) OVER earlier AS customer_prior_refunds,
       count(*) FILTER (order_is_failed) OVER earlier AS customer_prior_failures
FROM attempts LEFT JOIN purchases USING (order_id)
WINDOW earlier AS (PARTITION BY user_id ORDER BY order_created_at NULLS FIRST, order_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
