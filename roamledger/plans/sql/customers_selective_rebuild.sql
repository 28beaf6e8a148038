WITH totals AS $customer_totals_merge
FROM $customers_from_totals
