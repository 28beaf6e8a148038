WITH trimmed AS (
    SELECT user_id,
           regexp_replace(COLUMNS('platform|ip_country|created_at'), $outer_white_space, '', 'g'),
           regexp_replace(replace(acquisition_channel, ' ', '_'), $outer_white_space, '', 'g')
               AS channel
    FROM raw_users
), parsed AS (
    SELECT *, regexp_extract(
        created_at,
        '\A(\d{4}-\d\d-\d\d)(?:([ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?)?\z',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS part,
        coalesce(TRY_CAST(part['hours'] AS INT) * 60 + TRY_CAST(part['minutes'] AS INT), 0) AS shift
    FROM trimmed
)
SELECT user_id, lower(platform) AS platform, lower(channel) AS acquisition_channel,
       upper(ip_country) AS ip_country,
       CASE WHEN shift <= 14 * 60 AND part.day >= '0001'
            THEN TRY_CAST(part.day || part.clock AS TIMESTAMP)
                 - to_minutes(if(part.sign = '-', -shift, shift)) END AS created_at
FROM parsed
