SELECT employee_id, last_name, first_name, c.transport_mode, distance_km, geo_reason
FROM {{validate_commutes}} c
JOIN employees USING (employee_id)
WHERE geo_status = 'ALERTE'
ORDER BY employee_id
