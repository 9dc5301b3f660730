SELECT run_id, dq_score, dq_score < 80 AS blocked,
    if(blocked OR count(employee_id) = 0, 'DQ_CHECKED', 'SUCCESS') AS status,
    count(employee_id) AS n_employees, n_activities,
    if(blocked, 0, n_employees) AS n_rewards,
    if(blocked, 0, 1) AS n_bundles,
    if(n_rewards = 0, 0, 1 + n_announced) AS n_messages
FROM {{freshly_loaded}}
GROUP BY run_id, dq_score, n_activities, n_announced
