WITH changes AS (
    SELECT order_id, updated_at, is_completed, date_trunc('month', created_at)::DATE AS own_month,
           $amount_in_usd AS usd
    FROM $distinct_status_changes LEFT JOIN $stg_exchange_rates USING (currency)
), months AS (SELECT DISTINCT own_month AS order_month FROM changes WHERE own_month IS NOT NULL),
states AS (
    (SELECT DISTINCT ON (order_month, order_id) 'close' AS seen, order_month, changes.*
     FROM months JOIN changes ON (updated_at >= order_month + INTERVAL 1 MONTH) IS NOT TRUE
     ORDER BY order_month, order_id, updated_at DESC NULLS LAST)
    UNION ALL
    (SELECT DISTINCT ON (order_id) 'now', own_month, * FROM changes
     ORDER BY order_id, updated_at DESC NULLS LAST)
)
SELECT order_month, count(*) FILTER (seen = 'close') AS orders_at_close,
       count(*) FILTER (seen = 'now') AS orders_now,
       ifnull(sum(usd) FILTER (seen = 'close'), 0) AS revenue_at_close_usd,
       ifnull(sum(usd) FILTER (seen = 'now'), 0) AS revenue_now_usd,
       revenue_now_usd - revenue_at_close_usd AS restated_usd
FROM months
LEFT JOIN (FROM states WHERE is_completed AND own_month = order_month) USING (order_month)
GROUP BY order_month
