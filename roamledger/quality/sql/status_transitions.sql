WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at NULLS FIRST) AS step
    FROM $distinct_status_changes
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       count(DISTINCT a.order_id) AS orders,
       avg(date_diff('microsecond', a.updated_at, b.updated_at)) / 3600e6 AS avg_hours,
       max(date_diff('microsecond', a.updated_at, b.updated_at)) / 3600e6 AS max_hours,
       count(*) FILTER (b.updated_at::DATE > b.created_at::DATE) AS late_transitions
FROM steps a JOIN steps b ON b.order_id = a.order_id AND b.step = a.step + 1
GROUP BY ALL
