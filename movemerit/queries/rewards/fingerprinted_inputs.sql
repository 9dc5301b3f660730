SELECT e.*, declared_sport, coalesce(n, 0)::INTEGER AS nb_activities,
    md5(concat_ws('|', employee_id,
        coalesce(regexp_replace(gross_salary::VARCHAR, '0$', ''), 'nan'),
        coalesce(transport_mode, 'None'), coalesce(declared_sport, 'None'), nb_activities))
        AS row_hash
FROM employees e
LEFT JOIN employee_sports USING (employee_id)
LEFT JOIN (SELECT employee_id, count(DISTINCT activity_id) AS n FROM activities GROUP BY ALL)
    USING (employee_id)
