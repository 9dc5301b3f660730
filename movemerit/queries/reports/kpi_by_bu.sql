SELECT run_id, business_unit, count(*) AS n_employees,
    count(*) FILTER (eligible_prime) AS n_eligible_prime,
    count(*) FILTER (eligible_wellness) AS n_eligible_wellness,
    sum(prime_amount)::DECIMAL(18, 2) AS total_prime_cost,
    sum(wellness_days)::BIGINT AS total_wellness_days
FROM rewards
JOIN employees USING (employee_id)
GROUP BY ALL
