WITH homes AS (
    SELECT employee_id, transport_mode, provider, lat, lon
    FROM (SELECT *, unnest(['primary', 'fallback']) AS provider FROM employees)
    JOIN {{cache_entries}} ON cache_key = provider || '::' || coalesce(address, '')
), judged AS {{judged_homes}}
SELECT employee_id, p.distance_km AS km_primary, f.distance_km AS km_fallback,
    p.geo_status AS status_primary, f.geo_status AS status_fallback,
    CASE WHEN p.geo_status = 'OK' AND f.geo_status <> 'OK' THEN 'lost'
         WHEN f.geo_status = 'OK' AND p.geo_status <> 'OK' THEN 'gained'
         ELSE 'none' END AS bonus_effect
FROM judged p
JOIN judged f USING (employee_id)
WHERE p.provider = 'primary' AND f.provider = 'fallback'
