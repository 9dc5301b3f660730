WITH delivered AS (SELECT DISTINCT coalesce(adresse, '') AS address FROM hr_rows),
entries AS (
    SELECT *, false AS is_new FROM {{cache_entries}}
    UNION ALL
    SELECT 'primary::' || address, lat, lon, true
    FROM delivered
    LEFT JOIN (SELECT * FROM gazetteer WHERE isfinite(lat) AND isfinite(lon)) USING (address)
    WHERE 'primary::' || address NOT IN (SELECT cache_key FROM geocode_cache)
), cut AS (SELECT *, nullif(strpos(cache_key, '::'), 0) AS split FROM entries)
SELECT cache_key, left(cache_key, split - 1) AS provider,
    coalesce(substr(cache_key, split + 2), cache_key) AS address, lat, lon, is_new
FROM cut
