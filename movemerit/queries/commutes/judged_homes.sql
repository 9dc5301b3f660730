-- The distance and verdict for a relation "homes" with transport_mode, lat and lon.
SELECT *,
    sin(radians(43.5657 - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(43.5657)) * sin(radians(3.9001 - lon) / 2) ** 2 AS hav,
    2 * 6371 * asin(sqrt(if(hav > 1, 1, abs(hav)))) AS exact_km,
    CAST(round(exact_km, 2) AS DECIMAL(7, 2)) AS distance_km,
    CASE transport_mode WHEN 'Marche/running' THEN 15.0
                        WHEN 'Vélo/Trottinette/Autres' THEN 25.0 END AS limit_km,
    CASE WHEN limit_km IS NULL THEN 'N/A'
         WHEN distance_km IS NULL THEN 'INCONNU'
         WHEN distance_km <= limit_km THEN 'OK' ELSE 'ALERTE' END AS geo_status
FROM homes
