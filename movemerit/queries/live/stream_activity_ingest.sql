WITH judged AS (
    SELECT DISTINCT activity_id, employee_id, start_date,
        CASE WHEN end_date IS NULL THEN 'no_end'
             WHEN end_date < start_date THEN 'ends_before_start'
             WHEN elapsed_seconds < 0 THEN 'negative_duration'
             WHEN employee_id IS NOT NULL AND last_name IS NULL THEN 'unknown_employee'
        END AS reason,
        a.loaded_at > start_date + INTERVAL 7 DAY AS is_late
    FROM activities a
    LEFT JOIN employees USING (employee_id)
)
SELECT activity_id, employee_id, start_date, if(reason IS NULL, 'stored', 'quarantined') AS route,
    reason, is_late
FROM judged
