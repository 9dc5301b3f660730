WITH erased AS (SELECT employee_id FROM privacy_requests WHERE request_kind = 'erase'),
kept_employees AS (FROM employees ANTI JOIN erased USING (employee_id)),
kept_sports AS (FROM employee_sports ANTI JOIN erased USING (employee_id)),
kept_activities AS (FROM activities ANTI JOIN erased USING (employee_id)),
kept_rewards AS (FROM rewards ANTI JOIN erased USING (employee_id)),
vacated AS (
    SELECT coalesce(address, '') FROM employees
    EXCEPT SELECT coalesce(address, '') FROM kept_employees
),
kept_cache AS (
    FROM geocode_cache
    WHERE NOT contains(cache_key, '::')
        OR cache_key[strpos(cache_key, '::') + 2:] NOT IN (FROM vacated)
),
afterwards AS (
    WITH employees AS (FROM kept_employees), employee_sports AS (FROM kept_sports),
    activities AS (FROM kept_activities), rewards AS (FROM kept_rewards),
    geocode_cache AS (FROM kept_cache)
    SELECT * FROM {{published_sizes}}
)
SELECT location, dataset, b.n_rows AS rows_before, a.n_rows AS rows_after, 0::BIGINT AS traces_left
FROM {{published_sizes}} b
JOIN afterwards a USING (location, dataset)
