SELECT model, column_name, test, severity,
       if(test IN ('unique', 'accepted_values'), count(DISTINCT value), count(f.model)) AS failures,
       if(failures > 0, severity, 'pass') AS outcome
FROM $declared_tests LEFT JOIN $failing_rows f USING (model, column_name, test)
GROUP BY model, column_name, test, severity
