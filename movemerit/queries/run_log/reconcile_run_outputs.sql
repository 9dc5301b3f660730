WITH policies (run_id, rate, minimum) AS (VALUES ('20260101020000', 0.07, 15)),
snapshots AS (
    SELECT 'old' AS age, * FROM {{last_snapshot}}
    UNION ALL BY NAME
    SELECT 'new' AS age, * FROM {{decided_rewards}}
),
outputs AS (
    SELECT *, if(phase = 'republished' OR output_name = 'rewards', 'new', 'old') AS age
    FROM (SELECT unnest(['replayed', 'republished']) AS phase), (
        SELECT unnest(
            ['rewards', 'run_log', 'audit_record', 'report', 'analyst_view', 'manager_view']
        ) AS output_name
    )
),
shown AS (
    SELECT * FROM outputs JOIN snapshots USING (age)
    WHERE CASE
        WHEN output_name IN ('run_log', 'audit_record') THEN run_id IN (SELECT run_id FROM run_log)
        WHEN output_name IN ('report', 'analyst_view')
            THEN employee_id IN (SELECT employee_id FROM employees)
        ELSE true END
),
figures AS (
    SELECT phase, output_name,
        count(*) FILTER (eligible_prime) AS n_prime,
        count(*) FILTER (eligible_wellness) AS n_wellness,
        coalesce(sum(prime_amount), 0)::DECIMAL(18, 2) AS total_cost_eur
    FROM outputs LEFT JOIN shown USING (phase, output_name)
    GROUP BY ALL
)
SELECT f.*,
    (f.n_prime, f.n_wellness, f.total_cost_eur) = (r.n_prime, r.n_wellness, r.total_cost_eur)
        AS agrees
FROM figures f
JOIN figures r ON r.phase = f.phase AND r.output_name = 'rewards'
