WITH cells AS (
    SELECT *, struct_pack(acquisition_cohort_month, acquisition_channel) AS cell
    FROM $customers_mart
)
SELECT cell.*, * EXCLUDE (cell) FROM $customer_metrics_per_cell
