WITH homes AS (SELECT * FROM employees JOIN {{geocode_enrich}} USING (employee_id))
SELECT employee_id, transport_mode, distance_km, geo_status,
    CASE geo_status
        WHEN 'N/A' THEN 'Mode non contrôlé'
        WHEN 'INCONNU' THEN 'Distance non calculable'
        WHEN 'OK' THEN printf('%.1f km <= %.1f km', distance_km::DOUBLE, limit_km::DOUBLE)
        ELSE printf('%.1f km > %.1f km — déclaration suspecte',
                    distance_km::DOUBLE, limit_km::DOUBLE)
    END AS geo_reason
FROM {{judged_homes}}
