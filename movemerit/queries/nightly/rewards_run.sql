SELECT * EXCLUDE (dq_score, n_activities, n_announced), dq_score, 'SUCCESS' AS status
FROM {{freshly_loaded}}
WHERE dq_score >= 55 AND employee_id IS NOT NULL
