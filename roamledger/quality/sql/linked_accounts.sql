WITH RECURSIVE owners AS (SELECT DISTINCT order_id, user_id FROM $stg_orders),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM owners a JOIN owners b ON a.order_id = b.order_id AND a.user_id != b.user_id
), reached(user_id, other) AS (
    FROM links
    UNION
    SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
), grouped AS (SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE links.user_id = grouped.user_id) AS direct_links
FROM grouped
