WITH buyers AS (
    SELECT total_revenue_usd AS revenue,
           1 + 100 * (rank() OVER (ORDER BY total_revenue_usd DESC,
               user_id) - 1) // count(*) OVER ()
               AS percentile
    FROM $customers_mart
    WHERE total_purchases > 0
)
SELECT percentile, count(*) AS customers, sum(revenue) AS revenue_usd,
       min(revenue) AS min_revenue_usd,
       (sum(revenue_usd) OVER (ORDER BY percentile))::DOUBLE / nullif(sum(revenue_usd) OVER (), 0)
           AS cumulative_share
FROM buyers
GROUP BY percentile
