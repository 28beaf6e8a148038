WITH waits AS (SELECT days_to_second_purchase AS wait FROM $customers_mart WHERE wait IS NOT NULL),
bins AS (
    SELECT unnest(range(0, top, 7)) AS bin_start, top, median_days
    FROM (SELECT greatest((max(wait) + 6) // 7, 1) * 7 AS top, median(wait::DOUBLE) AS median_days
          FROM waits HAVING count(*) > 0)
)
SELECT bin_start, bin_start + 7 AS bin_end,
       (SELECT count(*) FROM waits
        WHERE wait >= bin_start AND (wait < bin_start + 7 OR bin_start + 7 = top)) AS customers,
       median_days
FROM bins
