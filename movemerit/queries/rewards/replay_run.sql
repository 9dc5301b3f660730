SELECT run_id, run_id = '20260101020000' AS replaced, count(*) AS n_rows,
    count(DISTINCT employee_id) AS n_employees,
    count(*) FILTER (eligible_prime) AS n_prime,
    count(*) FILTER (eligible_wellness) AS n_wellness,
    coalesce(sum(nb_activities), 0)::BIGINT AS total_activities,
    coalesce(sum(prime_amount), 0)::DECIMAL(18, 2) AS total_cost_eur
FROM (
    SELECT * FROM rewards WHERE run_id <> '20260101020000'
    UNION ALL BY NAME
    SELECT * REPLACE ('20260101020000' AS run_id) FROM {{compute_rewards}}
)
GROUP BY run_id
