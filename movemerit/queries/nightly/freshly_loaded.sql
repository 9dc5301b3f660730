-- What tonight's deliveries come to once loaded: their size, their score and, gate aside, their
-- rewards. With nobody on the roster there is still one row, without an employee.
WITH roster AS {{clean_sources}},
employees AS (SELECT * EXCLUDE (declared_sport) FROM roster),
employee_sports AS (SELECT employee_id, declared_sport FROM roster),
accepted AS {{load_activities}}
SELECT * FROM (
    WITH activities AS (SELECT * FROM accepted),
    night AS (
        SELECT '20260228020000' AS run_id,
            (100 - sum(if(n_found > 0, weight, 0)))::INTEGER AS dq_score,
            (SELECT count(*) FROM activities) AS n_activities,
            (SELECT least(count(employee_id), 3) FROM activities)::INTEGER AS n_announced
        FROM {{weighted_checks}}
    )
    SELECT * FROM night LEFT JOIN {{compute_rewards}} USING (run_id)
)
