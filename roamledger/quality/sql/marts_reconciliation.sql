WITH sides AS (
    SELECT CASE WHEN user_id IS NULL THEN 'nobody'
                WHEN user_id IN (SELECT user_id FROM raw_users) THEN 'known' ELSE 'unknown' END
                    AS side,
           ifnull(COLUMNS('^total_|ed_orders'), 0)::DECIMAL(38, 9)
    FROM $customer_order_totals
    UNION ALL
    SELECT 'customers', COLUMNS('^total_|ed_orders')::DECIMAL(38, 9) FROM $customers_mart
)
SELECT measure, sum(if(side != 'customers', figure, 0)) AS in_orders,
       sum(if(side = 'customers', figure, 0)) AS in_customers,
       sum(if(side = 'nobody', figure, 0)) AS without_user,
       sum(if(side = 'unknown', figure, 0)) AS unknown_user,
       in_orders - in_customers - without_user - unknown_user AS unexplained
FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (side)) INTO NAME measure VALUE figure)
GROUP BY measure
