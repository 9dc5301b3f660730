SELECT run_id, run_date IS NOT NULL AS logged, coalesce(dq_score, 0) AS score,
    coalesce(summary[1], 0) AS rules_total, coalesce(summary[2], 0) AS rules_passed,
    coalesce(len(checks), 0)::INTEGER AS n_checks
FROM {{decoded_log}}
FULL JOIN (SELECT DISTINCT run_id FROM rewards) USING (run_id)
