WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY created_at, run_id) AS nth
    FROM rewards
)
SELECT a.run_id AS from_run, b.run_id AS to_run,
    a.reward_category AS from_category, b.reward_category AS to_category,
    count(*) AS n_employees,
    sum(coalesce(b.prime_amount, 0) - coalesce(a.prime_amount, 0))::DECIMAL(18, 2) AS cost_delta
FROM ranked a
JOIN ranked b ON b.employee_id = a.employee_id AND b.nth = a.nth + 1
GROUP BY ALL
