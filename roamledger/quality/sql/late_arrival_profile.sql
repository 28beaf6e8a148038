WITH arrivals AS (
    SELECT order_ref, updated_at, min(loaded_at) AS arrived_at
    FROM order_deliveries WHERE updated_at IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT greatest(arrived_at::DATE + (arrived_at::TIME > '08:00')::INT - 1 - updated_at::DATE, 0)
               AS needed,
           date_diff('microsecond', updated_at, arrived_at) / 3600e6 AS hours,
           updated_at = max(updated_at) OVER (PARTITION BY order_ref) AS is_latest
    FROM arrivals
)
SELECT c.needed AS lookback_days, count(*) AS status_changes, avg(hours) AS avg_delay_hours,
       max(hours) AS max_delay_hours,
       (SELECT count(*) FROM changes WHERE needed > c.needed) AS missed_changes,
       (SELECT count(*) FROM changes WHERE needed > c.needed AND is_latest) AS stale_orders,
       (SELECT avg((needed <= c.needed)::INT) FROM changes) AS covered_share
FROM changes c
GROUP BY c.needed
