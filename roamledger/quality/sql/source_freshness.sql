WITH newest AS (
    SELECT 'raw_orders' AS source_name, max(created_at) AS max_loaded_at FROM raw_orders
    UNION ALL SELECT 'raw_users', max(created_at) FROM $stg_users
), checks AS (
    SELECT *, unnest(['2026-01-01 08:00:00', '2026-01-03 08:00:00',
               '2026-01-05 08:00:00'])::TIMESTAMP
        AS checked_at
    FROM newest
)
SELECT *, date_diff('microsecond', max_loaded_at, checked_at) / 3600e6 AS age_hours,
       CASE WHEN age_hours > 72 OR age_hours IS NULL THEN 'error'
            WHEN age_hours > 36 THEN 'warn' ELSE 'pass' END AS outcome
FROM checks
