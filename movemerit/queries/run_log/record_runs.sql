SELECT run_id, 'refused' AS outcome, run_date, job_version, status, n_employees, n_prime,
    n_wellness, total_cost_eur, n_geo_alerts
FROM run_log
SEMI JOIN rewards USING (run_id)
UNION ALL
SELECT run_id, 'inserted', first_created_at, '3.1.0', 'SUCCESS',
    * EXCLUDE (run_id, first_created_at)
FROM {{run_figures}}
ANTI JOIN run_log USING (run_id)
