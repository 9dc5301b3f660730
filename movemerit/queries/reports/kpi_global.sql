SELECT run_id, run_date, l.job_version, dq_score, count(*) AS total_employees,
    count(*) FILTER (eligible_prime) AS n_eligible_prime,
    count(*) FILTER (eligible_wellness) AS n_eligible_wellness,
    count(*) FILTER (eligible_prime AND eligible_wellness) AS n_both,
    sum(prime_amount)::DECIMAL(18, 2) AS total_annual_cost,
    count(*) FILTER (geo_alert_prime) AS n_geo_alerts
FROM rewards
LEFT JOIN run_log l USING (run_id)
GROUP BY ALL
