SELECT model, column_name, test, value,
       if(test IN ('accepted_values', 'relationships'), value, id) AS offender
FROM $tested_values
QUALIFY CASE test
    WHEN 'not_null' THEN value IS NULL
    WHEN 'unique' THEN count(value) OVER (PARTITION BY model, column_name, test, value) > 1
    WHEN 'relationships' THEN value IS NOT NULL AND value NOT IN (SELECT user_id FROM raw_users)
    WHEN 'accepted_values' THEN value NOT IN ('completed', 'refunded', 'failed')
    ELSE TRY_CAST(value AS DOUBLE) < if(column_name = 'customer_attempt_number', 1, 0)
END
