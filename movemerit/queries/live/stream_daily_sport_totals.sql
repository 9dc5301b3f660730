SELECT start_date::DATE AS activity_day, sport_type,
    count(*) FILTER (NOT late) AS n_activities,
    count(*) FILTER (late) AS n_late,
    sum(if(late, 0, greatest(distance_m, 0)))::BIGINT AS total_distance_m,
    sum(if(late, 0, greatest(elapsed_seconds, 0)))::BIGINT AS total_seconds
FROM (SELECT DISTINCT *, loaded_at > start_date + INTERVAL 7 DAY AS late FROM activities)
GROUP BY ALL
