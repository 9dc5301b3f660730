WITH tonight AS {{freshly_loaded}},
rewards AS (
    SELECT *, NULL AS created_at FROM tonight WHERE dq_score >= 55 AND employee_id IS NOT NULL
)
SELECT run_id, if(n_employees > 0, 'SUCCESS', 'DQ_CHECKED') AS status, dq_score, n_employees,
    n_prime, n_wellness, total_cost_eur, n_geo_alerts,
    if(dq_score >= 55, 1, 0) AS n_bundles,
    if(n_employees > 0, 1 + n_announced, 0) AS n_messages
FROM (SELECT DISTINCT run_id, dq_score, n_announced FROM tonight)
LEFT JOIN {{run_figures}} USING (run_id)
