FROM main.raw_orders WHERE (updated_at >= '2026-01-01') IS NOT TRUE
