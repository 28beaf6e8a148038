-- The median here is exact; the job's may be a close neighbour of it.
SELECT purchase_num, count(*) AS orders,
       ((20 * sum(wait) + count(*)) // (2 * count(*)))::DECIMAL(17, 0) * .1 AS avg_days,
       quantile_disc(wait, 0.5) AS median_days
FROM (SELECT customer_purchase_number AS purchase_num, days_since_previous_purchase AS wait
      FROM $orders_mart)
WHERE purchase_num BETWEEN 2 AND 8 AND wait IS NOT NULL
GROUP BY purchase_num
