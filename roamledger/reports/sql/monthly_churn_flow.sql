WITH purchases AS (
    SELECT user_id, order_created_at AS bought_at FROM $orders_mart
    WHERE NOT order_is_failed AND user_id IS NOT NULL AND bought_at IS NOT NULL
), months AS (
    SELECT opens, opens + INTERVAL 1 MONTH AS closes
    FROM (SELECT unnest(generate_series(date_trunc('month', min(bought_at)), max(bought_at),
                                        INTERVAL 1 MONTH)) AS opens FROM purchases)
), standing AS (
    SELECT opens, user_id, bool_or(bought_at < opens) AS known,
           bool_or(bought_at < opens AND bought_at >= opens - INTERVAL 90 DAYS) AS at_start,
           bool_or(bought_at >= closes - INTERVAL 90 DAYS) AS at_end
    FROM months JOIN purchases ON bought_at < closes
    GROUP BY ALL
)
SELECT opens::DATE AS month_start, count(*) FILTER (at_start) AS active_at_start,
       count(*) FILTER (at_end AND NOT known) AS new_customers,
       count(*) FILTER (at_end AND known AND NOT at_start) AS reactivated,
       count(*) FILTER (at_start AND NOT at_end) AS churned,
       count(*) FILTER (at_end) AS active_at_end
FROM standing
GROUP BY ALL
