-- The customers mart over a relation named totals.
SELECT user_id, platform, acquisition_channel, ip_country, country_name AS ip_country_name,
       created_at AS signup_at,
       ifnull(COLUMNS('^total_|ed_orders'), 0), COLUMNS('^(first|last)_(order|purchase)_at'),
       last_order_at::DATE - first_order_at::DATE AS customer_lifetime_days,
       (totals.total_purchases >= 2) IS TRUE AS is_repeat_purchaser,
       date_trunc('month', first_purchase_at)::TIMESTAMP AS acquisition_cohort_month,
       days_to_second_purchase,
       (days_to_second_purchase <= 90) IS TRUE AS has_repeat_within_90d,
       (days_to_second_purchase <= 365) IS TRUE AS has_repeat_within_365d
FROM $stg_users
LEFT JOIN totals USING (user_id)
LEFT JOIN country_names ON country_code = ip_country
