WITH changed AS (
    FROM $changed_customers
    UNION
    SELECT if(created_at < '2025-12-31', 2, 3), user_id FROM $stg_users
    WHERE created_at >= '2025-12-01' AND created_at < '2026-01-01'
)
FROM $refreshed_customers
