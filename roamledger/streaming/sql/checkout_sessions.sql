WITH attempts AS (
    SELECT user_id, created_at, bool_or(is_failed) AS has_failed,
           date_diff('microsecond',
                     lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at), created_at)
                         AS gap
    FROM $stg_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY order_id, user_id, created_at
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60e6) OVER (PARTITION BY user_id ORDER BY created_at) AS n
    FROM attempts
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS attempts, count(*) FILTER (has_failed) AS failed_attempts
FROM numbered
GROUP BY user_id, n
