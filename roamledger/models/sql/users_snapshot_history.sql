WITH sightings AS (
    SELECT DISTINCT user_id, extracted_at, {
        platform: lower(regexp_replace(platform, $outer_white_space, '', 'g')),
        acquisition_channel:
            lower(regexp_replace(replace(acquisition_channel, ' ', '_'), $outer_white_space, '',
                'g')),
        ip_country: upper(regexp_replace(ip_country, $outer_white_space, '', 'g'))
    } AS traits
    FROM user_extracts
), openings AS (
    FROM sightings
    QUALIFY traits IS DISTINCT FROM lag(traits) OVER (PARTITION BY user_id ORDER BY extracted_at)
)
SELECT user_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY user_id ORDER BY extracted_at) AS valid_to, traits.*
FROM openings
