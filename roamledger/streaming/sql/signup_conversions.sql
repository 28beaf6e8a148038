SELECT order_id, updated_at AS completed_at, user_id, u.created_at AS signup_at,
       acquisition_channel,
       date_diff('microsecond', u.created_at, updated_at) / 3600e6 AS hours_after_signup
FROM $distinct_status_changes JOIN $stg_users u USING (user_id)
WHERE is_completed AND hours_after_signup >= 0 AND hours_after_signup < 7 * 24
