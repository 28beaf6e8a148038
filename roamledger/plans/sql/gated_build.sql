WITH RECURSIVE parents(model, parent) AS (
    VALUES ('stg_orders', 'raw_orders'), ('stg_users', 'raw_users'),
           ('stg_exchange_rates', 'raw_exchange_rates'), ('orders_latest_status', 'stg_orders'),
           ('orders_enriched', 'orders_latest_status'), ('orders_enriched', 'stg_users'),
           ('orders_enriched', 'stg_exchange_rates'), ('orders_numbered', 'orders_enriched'),
           ('customer_order_totals', 'orders_enriched'), ('orders_mart', 'orders_numbered'),
           ('customers_mart', 'customer_order_totals'), ('customers_mart', 'stg_users')
), verdicts AS MATERIALIZED (
    SELECT model, ifnull(min(outcome) FILTER (failures > 0), 'pass') AS verdict,
           count(*) FILTER (failures > 0) AS failed
    FROM $data_tests_report
    GROUP BY model
), blocked(model) AS (
    SELECT p.model FROM parents p JOIN verdicts v ON v.model = p.parent WHERE verdict = 'error'
    UNION
    SELECT p.model FROM parents p JOIN blocked b ON b.model = p.parent
)
SELECT v.model, verdict AS outcome, failed AS failed_tests, row_count
FROM verdicts v JOIN $warehouse_full_build sizes ON sizes.model = replace(v.model, 'raw_', 'stg_')
WHERE v.model NOT IN (FROM blocked)
UNION ALL
SELECT model, 'skipped', NULL, NULL FROM blocked
