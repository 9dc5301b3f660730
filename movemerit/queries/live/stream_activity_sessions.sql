WITH marked AS (
    SELECT *, greatest(start_date, end_date) AS finish,
        start_date - INTERVAL 30 MINUTE <= max(greatest(start_date, end_date)) OVER (
            PARTITION BY employee_id ORDER BY start_date, activity_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS continues
    FROM (SELECT DISTINCT * FROM activities WHERE employee_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (
        PARTITION BY employee_id ORDER BY start_date, activity_id) AS session_no
    FROM marked
)
SELECT employee_id, min(start_date) AS session_start, max(finish) AS session_end,
    count(*) AS n_activities, sum(greatest(distance_m, 0))::BIGINT AS total_distance_m
FROM numbered
GROUP BY employee_id, session_no
