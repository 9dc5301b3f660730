SELECT 1 AS check_no, count(*) - count(DISTINCT employee_id) AS n_found, 20 AS weight FROM employees
UNION ALL
SELECT 2, count(DISTINCT employee_id), 10
FROM employee_sports ANTI JOIN employees USING (employee_id)
UNION ALL
SELECT 3, count(*), 20 FROM employees WHERE gross_salary IS NULL OR gross_salary <= 0
UNION ALL
SELECT 4, count(*), 5
FROM employees WHERE transport_mode IS NULL OR transport_mode NOT IN {{valid_modes}}
UNION ALL
SELECT 5, count(*), 5 FROM employees WHERE hire_date > DATE '2026-02-28'
UNION ALL
SELECT 6, count(*), 10 FROM activities WHERE distance_m < 0
UNION ALL
SELECT 7, count(*), 5 FROM {{validate_commutes}} WHERE geo_status = 'ALERTE'
