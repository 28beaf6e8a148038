SELECT time_bucket(INTERVAL 6 HOURS, updated_at) - to_hours(back) AS window_start, payment_method,
       count(*) AS status_changes, count(*) FILTER (is_failed) AS failures,
       avg((is_failed IS TRUE)::INT) AS failure_share
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM $distinct_status_changes)
WHERE updated_at IS NOT NULL
GROUP BY ALL
