SELECT DISTINCT activity_id, employee_id, sport_type,
    if(distance_m > 0 AND elapsed_seconds > 0, distance_m / elapsed_seconds, NULL) AS speed,
    CASE WHEN distance_m NOT BETWEEN 0 AND 200000 THEN 'distance_range'
         WHEN elapsed_seconds NOT BETWEEN 0 AND 86400 THEN 'duration_range'
         WHEN end_date < start_date THEN 'ends_before_start'
         WHEN speed > max_speed THEN 'too_fast'
         WHEN speed < min_speed THEN 'too_slow' END AS reason
FROM activities
LEFT JOIN sport_catalog USING (sport_type)
WHERE reason IS NOT NULL
