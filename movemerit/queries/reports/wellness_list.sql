SELECT row_number() OVER (ORDER BY nb_activities DESC NULLS LAST, employee_id) AS row_no,
    employee_id, last_name, first_name, business_unit, contract_type, declared_sport,
    nb_activities, wellness_days, reward_category
FROM employees
JOIN {{last_snapshot}} USING (employee_id)
LEFT JOIN employee_sports USING (employee_id)
WHERE eligible_wellness
ORDER BY row_no
