-- Every employee with each of their activities once, or with one row of nulls.
SELECT employee_id, declared_sport, a.* EXCLUDE (employee_id)
FROM employees
LEFT JOIN employee_sports USING (employee_id)
LEFT JOIN (SELECT DISTINCT * FROM activities) a USING (employee_id)
