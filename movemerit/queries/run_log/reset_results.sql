SELECT 'employees' AS table_name, count(*) AS rows_before, count(*) AS rows_after, 11 AS n_columns
FROM employees
UNION ALL SELECT 'employee_sports', count(*), count(*), 3 FROM employee_sports
UNION ALL SELECT 'activities', count(*), count(*), 9 FROM activities
UNION ALL SELECT 'rewards', count(*), 0, 12 FROM rewards
UNION ALL SELECT 'run_log', count(*), 0, 12 FROM run_log
