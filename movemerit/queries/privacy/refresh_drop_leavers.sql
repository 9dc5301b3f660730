SELECT employee_id, business_unit,
    (SELECT count(*) FROM employee_sports WHERE employee_id = e.employee_id) AS n_sport_rows,
    (SELECT count(*) FROM activities WHERE employee_id = e.employee_id) AS n_activity_rows,
    (SELECT count(*) FROM rewards WHERE employee_id = e.employee_id) AS n_reward_rows,
    coalesce((SELECT sum(prime_amount) FROM rewards WHERE employee_id = e.employee_id), 0)
        ::DECIMAL(18, 2) AS prime_removed
FROM employees e
ANTI JOIN hr_rows ON id_salarie = employee_id
