SELECT grouping(business_unit, sport_type, activity_month)::INTEGER AS totalled,
    business_unit, sport_type, activity_month, count(*) AS n_activities,
    count(DISTINCT employee_id) AS n_employees,
    sum(greatest(distance_m, 0))::BIGINT AS total_distance_m,
    sum(greatest(elapsed_seconds, 0))::BIGINT AS total_seconds
FROM (SELECT DISTINCT *, date_trunc('month', start_date)::DATE AS activity_month FROM activities)
JOIN employees USING (employee_id)
GROUP BY CUBE (business_unit, sport_type, activity_month)
HAVING count(*) > 0
