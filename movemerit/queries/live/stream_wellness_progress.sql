SELECT employee_id, year(start_date)::INTEGER AS activity_year, count(*) AS n_activities,
    greatest(15 - n_activities, 0)::INTEGER AS n_missing,
    if(n_missing = 0, 5, 0) AS wellness_days,
    list(start_date ORDER BY start_date)[15] AS qualified_at
FROM {{employee_activities}}
WHERE declared_sport IS NOT NULL AND activity_id IS NOT NULL
GROUP BY employee_id, activity_year
