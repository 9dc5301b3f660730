SELECT employee_id, declared_sport IS NOT NULL AS declared, count(activity_id) AS n_all,
    count(*) FILTER (start_date >= TIMESTAMP '2025-02-28 02:00:00'
                     AND start_date < TIMESTAMP '2026-02-28 02:00:00') AS n_trailing,
    declared AND n_trailing >= 15 AS eligible_wellness,
    if(eligible_wellness, 5, 0) AS wellness_days,
    declared AND n_all >= 15 AND n_trailing < 15 AS lapsed
FROM {{employee_activities}}
GROUP BY employee_id, declared_sport
