WITH buyers AS (
    SELECT total_purchases AS n, count(*) OVER () AS everyone FROM $customers_mart WHERE n > 0
)
SELECT CASE WHEN n > 10 THEN '11+' WHEN n > 5 THEN '6-10' WHEN n > 3 THEN '4-5'
            WHEN n > 1 THEN n::VARCHAR ELSE '1 (one-time)' END AS purchase_bucket,
       count(*) AS customers,
       ((2000 * customers + everyone) // (2 * everyone) * 0.1)::DECIMAL(18, 1) AS pct_of_total,
       min(n) AS sort_key
FROM buyers
GROUP BY purchase_bucket, everyone
