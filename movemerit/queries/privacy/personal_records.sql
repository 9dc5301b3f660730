SELECT employee_id, 'employees' AS source_table, employee_id AS record_key,
    loaded_at AS recorded_at, address AS free_text
FROM employees
UNION ALL
SELECT employee_id, 'employee_sports', employee_id, loaded_at, declared_sport FROM employee_sports
UNION ALL
SELECT employee_id, 'activities', activity_id::VARCHAR, loaded_at, comment_text FROM activities
UNION ALL
SELECT employee_id, 'rewards', run_id, created_at, reward_category FROM rewards
