SELECT run_id, check_no::INTEGER AS check_no, run_date, item ->> 'name' AS check_name,
    TRY_CAST(item ->> 'value' AS BIGINT) AS n_found, item ->> 'status' AS status,
    TRY_CAST(item ->> 'weight' AS INTEGER) AS weight, item ->> 'detail' AS detail
FROM (
    SELECT run_id, run_date, unnest(checks) AS item, generate_subscripts(checks, 1) AS check_no
    FROM {{decoded_log}}
)
ORDER BY run_id, check_no
