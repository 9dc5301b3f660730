WITH marked AS (
    SELECT *, greatest(start_date, end_date) AS finish,
        start_date <= max(greatest(start_date, end_date)) OVER (
            PARTITION BY employee_id ORDER BY start_date, activity_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS continues
    FROM {{employee_activities}}
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (
        PARTITION BY employee_id ORDER BY start_date, activity_id) AS outing
    FROM marked
), outings AS (
    SELECT employee_id, declared_sport, count(activity_id) AS n,
        epoch_us(max(finish)) - epoch_us(min(start_date)) AS micros
    FROM numbered
    GROUP BY employee_id, declared_sport, outing
)
SELECT employee_id, sum(n)::BIGINT AS n_activities, count(micros) AS n_outings,
    (coalesce(sum(micros), 0) // 1000000)::BIGINT AS active_seconds,
    declared_sport IS NOT NULL AND n_activities >= 15 AS eligible_recorded,
    declared_sport IS NOT NULL AND n_outings >= 15 AS eligible_adjusted
FROM outings
GROUP BY employee_id, declared_sport
