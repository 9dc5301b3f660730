-- Each activity once, with its label fixed and its missing values derived.
WITH labelled AS (
    SELECT DISTINCT * REPLACE (if(sport_type = 'Runing', 'Running', sport_type) AS sport_type)
    FROM activities
), measured AS (
    SELECT a.* REPLACE (if(NOT has_distance, NULL, distance_m) AS distance_m), usual_speed
    FROM labelled a
    LEFT JOIN sport_catalog USING (sport_type)
), timed AS (
    SELECT * REPLACE (
        CASE WHEN elapsed_seconds IS NOT NULL THEN elapsed_seconds
             WHEN end_date IS NOT NULL
                 THEN TRY_CAST((epoch_us(end_date) - epoch_us(start_date)) // 1000000 AS INTEGER)
             WHEN distance_m > 0 AND usual_speed > 0
                 THEN TRY_CAST(trunc(distance_m / usual_speed) AS INTEGER)
        END AS elapsed_seconds)
    FROM measured
)
SELECT activity_id, employee_id, start_date,
    coalesce(end_date, start_date + to_seconds(elapsed_seconds)) AS end_date,
    sport_type, distance_m, elapsed_seconds, nullif(comment_text, '') AS comment_text
FROM timed
