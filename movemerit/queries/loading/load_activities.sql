SELECT *
FROM {{completed_activities}}
WHERE end_date >= start_date
    AND coalesce(elapsed_seconds, 0) >= 0
    AND coalesce(length(sport_type), 0) <= 64
    AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM employees))
