SELECT * EXCLUDE (details_json)
FROM run_log
ANTI JOIN rewards USING (run_id)
UNION ALL
SELECT run_id, run_date, job_version, 'SUCCESS', dq_score,
    f.* EXCLUDE (run_id, first_created_at), 0::DECIMAL(8, 2)
FROM run_log
JOIN {{run_figures}} f USING (run_id)
