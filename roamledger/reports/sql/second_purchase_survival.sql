WITH observed AS (
    SELECT acquisition_channel, is_repeat_purchaser AS came_back,
           if(came_back, days_to_second_purchase, DATE '2026-01-01' - first_purchase_at::DATE)
               AS days
    FROM $customers_mart
    WHERE first_purchase_at < '2026-01-01' AND days IS NOT NULL
), steps AS (
    SELECT acquisition_channel, days,
           (SELECT count(*) FROM observed o
            WHERE o.acquisition_channel IS NOT DISTINCT FROM s.acquisition_channel
              AND o.days >= s.days) AS at_risk,
           count(*) AS repeats
    FROM observed s
    WHERE came_back
    GROUP BY acquisition_channel, days
)
SELECT *, 1 - product(1 - repeats / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY days)
    AS repeat_probability
FROM steps
