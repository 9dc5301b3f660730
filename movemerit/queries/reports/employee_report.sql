SELECT employee_id, last_name, first_name, business_unit, contract_type, gross_salary,
    years_old AS age,
    round((DATE '2026-02-28' - hire_date) / 365.25, 1)::DECIMAL(6, 1) AS seniority_years,
    e.transport_mode, distance_km, geo_status, geo_reason, declared_sport, nb_activities,
    eligible_prime, prime_amount, geo_alert_prime, eligible_wellness, wellness_days,
    reward_category, row_hash, job_version, created_at AS run_date
FROM employees e
JOIN {{employee_years}} USING (employee_id)
JOIN {{validate_commutes}} USING (employee_id)
LEFT JOIN employee_sports USING (employee_id)
LEFT JOIN {{last_snapshot}} USING (employee_id)
ORDER BY employee_id
