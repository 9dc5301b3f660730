SELECT child_table, employee_id, count(*) AS n_rows
FROM (
    SELECT *
    FROM (
        SELECT 'employee_sports' AS child_table, employee_id FROM employee_sports
        UNION ALL SELECT 'activities', employee_id FROM activities
        UNION ALL SELECT 'rewards', employee_id FROM rewards
    )
    ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'sport_rows', id_salarie FROM sport_rows ANTI JOIN hr_rows USING (id_salarie)
)
WHERE employee_id IS NOT NULL
GROUP BY ALL
