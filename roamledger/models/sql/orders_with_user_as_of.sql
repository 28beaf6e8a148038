WITH versions AS (FROM $users_snapshot_history),
chosen AS (
    SELECT order_id, o.user_id, created_at,
           coalesce(max(valid_from) FILTER (valid_from <= created_at),
                    min(valid_from) FILTER (valid_from > created_at)) AS version_from
    FROM $orders_latest_status o LEFT JOIN versions USING (user_id)
    GROUP BY ALL
)
SELECT chosen.*, v.platform, v.acquisition_channel, v.ip_country,
       CASE WHEN u.user_id IS NOT NULL
            THEN v.acquisition_channel IS DISTINCT FROM u.acquisition_channel END AS channel_changed
FROM chosen
LEFT JOIN versions v ON v.user_id = chosen.user_id AND v.valid_from = version_from
LEFT JOIN $stg_users u ON u.user_id = v.user_id
