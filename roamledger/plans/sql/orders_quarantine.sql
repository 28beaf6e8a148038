SELECT order_id, updated_at, user_id, status, amount, user_id IS NULL AS missing_user,
       ifnull(status NOT IN ('completed', 'refunded', 'failed'), false) AS bad_status,
       ifnull(amount < 0, false) AS negative_amount
FROM $distinct_status_changes
WHERE missing_user OR bad_status OR negative_amount
