WITH per_sport AS (
    SELECT employee_id, declared_sport, if(sport_type = 'Runing', 'Running', sport_type) AS sport,
        count(activity_id) AS n
    FROM {{employee_activities}}
    GROUP BY ALL
)
SELECT employee_id, declared_sport,
    first(sport ORDER BY n DESC, sport) FILTER (sport IS NOT NULL) AS main_sport,
    sum(n)::BIGINT AS n_activities,
    sum(if(sport = declared_sport, n, 0))::BIGINT AS n_in_declared,
    CASE WHEN declared_sport IS NULL THEN if(n_activities >= 15, 'missed_benefit', 'undeclared')
         WHEN n_activities = 0 THEN 'inactive'
         WHEN declared_sport = main_sport THEN 'match' ELSE 'other_sport' END AS verdict
FROM per_sport
GROUP BY employee_id, declared_sport
