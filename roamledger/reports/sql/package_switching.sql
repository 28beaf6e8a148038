SELECT from_package, to_package, count(*) AS switches, count(DISTINCT user_id) AS customers,
       switches / sum(switches) OVER (PARTITION BY from_package) AS share_of_from,
       avg(wait) AS avg_days_between
FROM $successive_purchases
GROUP BY from_package, to_package
