FROM main.raw_orders WHERE (updated_at >= '2025-12-01') IS NOT TRUE
