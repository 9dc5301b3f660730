SELECT employee_id, gross_salary, c.* EXCLUDE (employee_id), declared_sport,
    nb_activities::BIGINT AS nb_activities
FROM {{fingerprinted_inputs}}
JOIN {{validate_commutes}} c USING (employee_id)
