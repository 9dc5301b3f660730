SELECT e.*, declared_sport FROM employees e LEFT JOIN employee_sports USING (employee_id)
