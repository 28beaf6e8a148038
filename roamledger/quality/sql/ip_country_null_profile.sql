WITH users AS (FROM $stg_users),
segments AS (
    SELECT ip_country, unnest(['platform', 'acquisition_channel', 'signup_month']) AS dimension,
           unnest([platform, acquisition_channel, strftime(created_at, '%Y-%m')]) AS segment
    FROM users
)
SELECT dimension, segment, count(*) AS users, count(*) - count(ip_country) AS null_users,
       avg((ip_country IS NULL)::INT) AS null_rate,
       (SELECT avg((ip_country IS NULL)::INT) FROM users) AS overall_null_rate
FROM segments
GROUP BY dimension, segment
