-- The median here is exact; the job's may be a close neighbour of it.
SELECT count(*) AS repeat_customers,
       ((20 * sum(wait) + count(wait)) // nullif(2 * count(wait), 0))::DECIMAL(17, 0) * .1
           AS avg_days,
       quantile_disc(wait, 0.5) AS median_days,
       count(*) FILTER (wait <= 90) AS within_90d,
       ((2000 * within_90d + count(*)) // nullif(2 * count(*), 0) * 0.1)::DECIMAL(18, 1)
           AS pct_within_90d,
       ((2000 * count(*) FILTER (wait <= 365) + count(*)) // nullif(2 * count(*), 0) * 0.1)
           ::DECIMAL(18, 1) AS pct_within_365d
FROM (SELECT days_to_second_purchase AS wait FROM $customers_mart WHERE total_purchases > 1)
