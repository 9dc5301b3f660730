SELECT cache_key,
    if(len(coords) = 2 AND isfinite(coords[1]) AND isfinite(coords[2]), coords[1], NULL) AS lat,
    if(lat IS NULL, NULL, coords[2]) AS lon
FROM geocode_cache
