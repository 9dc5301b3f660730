SELECT *,
    CASE WHEN json_type(details, '$.checks') = 'ARRAY' THEN json_extract(details, '$.checks[*]')
         ELSE json_extract(details, '$.dq_checks[*]') END AS checks,
    [coalesce(if(n = trunc(n), TRY_CAST(n AS INTEGER), 0), 0)
     FOR n IN [TRY_CAST(item::VARCHAR AS DOUBLE)
               FOR item IN json_extract(details, ['$.ge_summary.total', '$.ge_summary.passed'])]]
        AS summary
FROM (SELECT *, if(json_valid(details_json), details_json, '{}') AS details FROM run_log)
