WITH report AS (
    SELECT score, json_object(
        'score', score,
        'blocking', blocking,
        'checks', list({
            name: ['duplicate_ids', 'orphan_sports', 'invalid_salary', 'unknown_mode',
                   'future_hire', 'negative_distance', 'geo_alerts'][check_no],
            value: n_found,
            status: status,
            weight: weight,
            detail: CASE check_no WHEN 6 THEN 'Une distance ne peut pas être négative'
                WHEN 7 THEN 'Domicile trop éloigné pour le mode déclaré' ELSE '' END
        } ORDER BY check_no),
        'ge_summary', {total: rules_total, passed: rules_passed})::VARCHAR AS details
    FROM {{quality_report}}
    GROUP BY score, blocking, rules_total, rules_passed
), scored AS (SELECT unnest(['20260228020000', '20250401020000']) AS run_id, * FROM report)
SELECT run_id, run_date, job_version, status, dq_score, n_employees, total_cost_eur, details_json
FROM run_log
ANTI JOIN scored USING (run_id)
UNION ALL
SELECT run_id, coalesce(run_date, TIMESTAMP '2026-02-28 02:00:00'), coalesce(job_version, '3.1.0'),
    'DQ_CHECKED', score, n_employees, total_cost_eur, details
FROM scored
LEFT JOIN run_log USING (run_id)
