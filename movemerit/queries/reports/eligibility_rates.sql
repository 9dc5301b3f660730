SELECT run_id, n_employees,
    n_prime, (round_even(1000 * n_prime / n_employees, 0) / 10)::DECIMAL(4, 1) AS pct_prime,
    n_wellness, (round_even(1000 * n_wellness / n_employees, 0) / 10)::DECIMAL(4, 1) AS pct_wellness
FROM {{run_figures}}
