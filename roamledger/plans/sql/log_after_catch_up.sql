FROM main.raw_orders WHERE (updated_at >= '2025-12-31') IS NOT TRUE
