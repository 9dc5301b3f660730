WITH counted (rule_no, mostly, n_checked, n_bad) AS (
    SELECT 1, 1.00, count(*), count(*) - count(start_date) FROM activities
    UNION ALL
    SELECT 2, 0.99, count(*), count(*) - count(employee_id) FROM activities
    UNION ALL
    SELECT 3, 0.98, count(activity_id), count(activity_id) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY activity_id) AS copies FROM activities)
    UNION ALL
    SELECT 4, 0.99, count(distance_m), count(*) FILTER (distance_m NOT BETWEEN 0 AND 200000)
    FROM activities
    UNION ALL
    SELECT 5, 0.99, count(elapsed_seconds),
        count(*) FILTER (elapsed_seconds NOT BETWEEN 600 AND 14400)
    FROM activities
    UNION ALL
    SELECT 6, 0.95, count(sport_type), count(sport_type) FILTER (emoji IS NULL)
    FROM activities LEFT JOIN sport_catalog USING (sport_type)
    UNION ALL
    SELECT unnest([7, 8]), 1.00, NULL, NULL
), judged AS (
    SELECT rule_no, n_checked, n_bad,
        coalesce(n_checked - n_bad >= mostly * n_checked, false) AS success
    FROM counted
)
SELECT *, (count(*) FILTER (success) OVER ())::INTEGER AS suite_passed
FROM judged
