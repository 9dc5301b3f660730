SELECT sha256(employee_id)[:16] AS pseudo_id, business_unit, contract_type,
    coalesce(years_old, 0) AS age, coalesce(years_served, 0) AS seniority_years, gross_salary,
    e.transport_mode, distance_km, geo_status
FROM employees e
JOIN {{employee_years}} USING (employee_id)
JOIN {{validate_commutes}} USING (employee_id)
