WITH totals AS (FROM $customer_order_totals)
FROM $customers_from_totals
