WITH runs AS (
    SELECT *,
        lag(n_employees IGNORE NULLS) OVER in_order AS usual,
        run_date::DATE - (lag(run_date) OVER in_order)::DATE AS gap
    FROM run_log
    WINDOW in_order AS (ORDER BY run_date, run_id)
)
SELECT run_id, 'not_finished' AS alert_kind, run_date, NULL::BIGINT AS observed,
    NULL::BIGINT AS baseline
FROM runs WHERE status IS DISTINCT FROM 'SUCCESS'
UNION ALL
SELECT run_id, 'low_quality', run_date, dq_score, 80 FROM runs WHERE dq_score < 80
UNION ALL
SELECT run_id, 'volume_shift', run_date, n_employees, usual
FROM runs WHERE abs(n_employees::BIGINT - usual) * 10 > usual
UNION ALL
SELECT run_id, 'missed_night', run_date, gap, 1 FROM runs WHERE gap > 1
