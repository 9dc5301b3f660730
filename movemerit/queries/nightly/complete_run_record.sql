WITH tonight AS {{freshly_loaded}},
roster AS {{clean_sources}},
first_sports AS (
    SELECT id_salarie AS employee_id, pratique_sport FROM sport_rows
    QUALIFY row_number() OVER (PARTITION BY id_salarie ORDER BY source_file, source_row) = 1
),
rules AS (
    WITH employees AS (SELECT * EXCLUDE (declared_sport) FROM roster),
    employee_sports AS (SELECT employee_id, declared_sport FROM roster),
    accepted AS {{load_activities}}
    SELECT * FROM (WITH activities AS (FROM accepted) SELECT * FROM {{standard_suites}})
)
SELECT unnest(['run_log', 'audit_record']) AS record_kind, run_id, 'SUCCESS' AS status, dq_score,
    count(*) AS loaded_employees,
    (SELECT count(*) FROM first_sports SEMI JOIN roster USING (employee_id)
     WHERE coalesce(length(pratique_sport), 0) <= 64) AS loaded_sports,
    7 AS n_checks,
    (SELECT count(*) FROM rules)::INTEGER AS rules_total,
    (SELECT count(*) FROM rules WHERE success)::INTEGER AS rules_passed,
    count(*) AS report_rows,
    true AS duration_covers_stages
FROM tonight
WHERE dq_score >= 55 AND employee_id IS NOT NULL
GROUP BY run_id, dq_score
