WITH rate_extracts AS (
    FROM main.rate_extracts WHERE extracted_at < '2026-01-02 06:00:00'
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2026-01-02 06:00:00' AS extracted_at FROM raw_exchange_rates
)
SELECT *, CASE WHEN valid_from = '2026-01-02 06:00:00' THEN 'opened'
               WHEN valid_to = '2026-01-02 06:00:00' THEN 'closed' ELSE 'kept' END AS action
FROM $rates_snapshot_history
