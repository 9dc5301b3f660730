WITH placed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, loaded_at) - to_hours(back) AS window_start,
        employee_id IS NULL OR end_date IS NULL OR sport_type IS NULL AS incomplete,
        elapsed_seconds NOT BETWEEN 0 AND 86400 AS bad_duration,
        distance_m NOT BETWEEN 0 AND 200000 AS bad_distance
    FROM activities, range(0, 24, 6) shifts (back)
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_rows,
    count(*) FILTER (incomplete) AS n_incomplete,
    count(*) FILTER (bad_duration) AS n_bad_duration,
    count(*) FILTER (bad_distance) AS n_bad_distance,
    count(*) FILTER (incomplete OR bad_duration OR bad_distance) AS n_bad,
    n_bad * 10 > n_rows AS alarm
FROM placed
GROUP BY window_start
