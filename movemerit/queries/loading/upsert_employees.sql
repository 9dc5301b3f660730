WITH incoming AS {{accepted_employees}},
changed AS (SELECT * FROM incoming EXCEPT SELECT * EXCLUDE (loaded_at) FROM employees)
SELECT *, TIMESTAMP '2026-02-28 02:00:00' AS loaded_at,
    if(employee_id IN (SELECT employee_id FROM employees), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, if(employee_id IN (SELECT employee_id FROM incoming), 'unchanged', 'absent')
FROM employees
ANTI JOIN changed USING (employee_id)
