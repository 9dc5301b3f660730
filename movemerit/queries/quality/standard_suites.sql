WITH counted (suite, rule_no, rule_kind, column_name, n_bad) AS (
    SELECT 'employees', 1, 'not_null', 'employee_id', count(*) - count(employee_id) FROM employees
    UNION ALL
    SELECT 'employees', 2, 'unique', 'employee_id', count(employee_id)
    FROM (FROM employees QUALIFY count(*) OVER (PARTITION BY employee_id) > 1)
    UNION ALL
    SELECT 'employees', 3, 'not_null', 'gross_salary', count(*) - count(gross_salary) FROM employees
    UNION ALL
    SELECT 'employees', 4, 'between', 'gross_salary', count(*)
    FROM employees WHERE gross_salary NOT BETWEEN 1 AND 500000
    UNION ALL
    SELECT 'employees', 5, 'in_set', 'transport_mode', count(*)
    FROM employees WHERE transport_mode NOT IN {{valid_modes}}
    UNION ALL
    SELECT 'activities', 1, 'unique', 'activity_id', count(activity_id)
    FROM (FROM activities QUALIFY count(*) OVER (PARTITION BY activity_id) > 1)
    UNION ALL
    SELECT 'activities', 2, 'not_null', 'employee_id', count(*) - count(employee_id) FROM activities
    UNION ALL
    SELECT 'activities', 3, 'not_null', 'start_date', count(*) - count(start_date) FROM activities
    UNION ALL
    SELECT 'activities', 4, 'not_null', 'end_date', count(*) - count(end_date) FROM activities
    UNION ALL
    SELECT 'activities', 5, 'not_null', 'sport_type', count(*) - count(sport_type) FROM activities
    UNION ALL
    SELECT 'activities', 6, 'between', 'elapsed_seconds', count(*)
    FROM activities WHERE elapsed_seconds NOT BETWEEN 0 AND 86400
    UNION ALL
    SELECT 'activities', 7, 'between', 'distance_m', count(*)
    FROM activities WHERE distance_m NOT BETWEEN 0 AND 200000
    UNION ALL
    SELECT 'employee_sports', 1, 'unique', 'employee_id', count(employee_id)
    FROM (FROM employee_sports QUALIFY count(*) OVER (PARTITION BY employee_id) > 1)
)
SELECT *, n_bad = 0 AS success, bool_and(n_bad = 0) OVER (PARTITION BY suite) AS suite_success
FROM counted
