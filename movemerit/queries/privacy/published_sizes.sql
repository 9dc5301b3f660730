SELECT 'store' AS location, 'employees' AS dataset, count(*) AS n_rows FROM employees
UNION ALL SELECT 'store', 'employee_sports', count(*) FROM employee_sports
UNION ALL SELECT 'store', 'activities', count(*) FROM activities
UNION ALL SELECT 'store', 'rewards', count(*) FROM rewards
UNION ALL SELECT 'store', 'geocode_cache', count(*) FROM geocode_cache
UNION ALL SELECT tier, dataset, n_rows FROM {{publish_tiers}}
UNION ALL SELECT 'report', table_name, n_rows FROM {{publish_report}}
