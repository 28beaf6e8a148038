SELECT model, column_name, test, offender, count(*) AS failing_rows FROM $failing_rows GROUP BY ALL
