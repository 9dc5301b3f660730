SELECT *, '20260228_020000' AS bundle_suffix
FROM (
    SELECT 1, 'employee_report', count(*) FROM {{employee_report}}
    UNION ALL SELECT 2, 'bonus_list', count(*) FROM {{bonus_list}}
    UNION ALL SELECT 3, 'wellness_list', count(*) FROM {{wellness_list}}
    UNION ALL SELECT 4, 'geo_alert_list', count(*) FROM {{geo_alert_list}}
    UNION ALL SELECT 5, 'kpi_summary', count(*) FROM {{kpi_summary}}
    UNION ALL SELECT 6, 'activity_log', count(*) FROM {{activity_log}}
    UNION ALL SELECT 7, 'quality_check_table', count(*) FILTER (run_id = '20260101020000')
        FROM {{quality_check_table}}
    UNION ALL SELECT 8, 'run_history', count(*) FROM {{run_history}}
) sizes (table_no, table_name, n_rows)
