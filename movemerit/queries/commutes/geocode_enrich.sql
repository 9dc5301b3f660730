WITH answered AS (
    SELECT employee_id,
        CASE WHEN cache_key IS NOT NULL THEN 'cache'
             WHEN g.address IS NOT NULL THEN 'gazetteer' ELSE 'none' END AS origin,
        if(cache_key IS NOT NULL, coords, [g.lat, g.lon]) AS pair,
        len(pair) = 2 AND isfinite(pair[1]) AND isfinite(pair[2]) AS usable
    FROM employees e
    LEFT JOIN geocode_cache ON cache_key = 'primary::' || coalesce(e.address, '')
    LEFT JOIN gazetteer g ON g.address = coalesce(e.address, '')
)
SELECT employee_id, origin, if(usable, pair[1], NULL) AS lat, if(usable, pair[2], NULL) AS lon
FROM answered
