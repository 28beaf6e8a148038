WITH counted AS (
    SELECT order_id, count(*) AS status_changes,
           count(DISTINCT [COLUMNS('user_id|created_at|amount|currency|esim|method|country')])
    FROM $distinct_status_changes
    GROUP BY order_id
)
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (order_id, status_changes))
      INTO NAME field_name VALUE distinct_values)
WHERE distinct_values > 1
