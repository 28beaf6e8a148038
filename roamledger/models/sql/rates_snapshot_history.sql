WITH sightings AS (
    SELECT DISTINCT currency, extracted_at,
           TRY_CAST(usd_rate::VARCHAR AS DECIMAL(18, 9)) AS usd_rate
    FROM rate_extracts
), openings AS (
    FROM sightings
    WINDOW seen AS (PARTITION BY currency ORDER BY extracted_at)
    QUALIFY row_number() OVER seen = 1 OR usd_rate IS DISTINCT FROM lag(usd_rate) OVER seen
)
SELECT currency, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY currency ORDER BY extracted_at) AS valid_to, usd_rate
FROM openings
