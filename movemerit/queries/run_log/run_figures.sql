SELECT run_id, min(created_at) AS first_created_at, count(*) AS n_employees,
    count(*) FILTER (eligible_prime) AS n_prime,
    count(*) FILTER (eligible_wellness) AS n_wellness,
    coalesce(sum(prime_amount), 0)::DECIMAL(18, 2) AS total_cost_eur,
    count(*) FILTER (geo_alert_prime) AS n_geo_alerts
FROM rewards
GROUP BY run_id
