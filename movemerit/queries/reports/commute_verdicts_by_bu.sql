SELECT business_unit, geo_status, count(*) AS n_employees,
    (round_even((sum(distance_km) * 100)::BIGINT / count(distance_km), 0) / 100)::DECIMAL(7, 2)
        AS mean_km
FROM employees
JOIN {{validate_commutes}} USING (employee_id)
GROUP BY ALL
