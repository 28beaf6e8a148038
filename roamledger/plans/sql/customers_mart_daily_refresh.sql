WITH changed AS $changed_customers
FROM $refreshed_customers
