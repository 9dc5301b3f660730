WITH recap AS (SELECT * FROM {{recap_payloads}} WHERE run_id = '20260101020000')
SELECT run_id, 'recap' AS kind, 0 AS seq, NULL AS activity_id, NULL AS message, payload
FROM recap
UNION ALL
SELECT run_id, 'activity', seq, activity_id, message, n.payload
FROM recap, {{featured_activities}}
JOIN {{stream_activity_notifications}} n USING (activity_id)
WHERE pick = 'latest'
