-- Prices every one of the 10,001 rates.
WITH budgets AS (
    SELECT business_unit, coalesce(sum(prime_amount), 0)::DECIMAL(18, 2) AS budget_eur
    FROM employees
    LEFT JOIN {{last_snapshot}} USING (employee_id)
    GROUP BY ALL
), bonuses AS (
    SELECT business_unit, rate_bp, (gross_salary * 100)::BIGINT * rate_bp AS exact,
        exact // 10000 + (exact % 10000 > 5000 OR exact % 20000 = 15000)::INTEGER AS cents
    FROM range(10001) rates (rate_bp), employees
    JOIN {{validate_commutes}} USING (employee_id)
    WHERE geo_status = 'OK' AND gross_salary > 0
), costs AS (
    SELECT business_unit, rate_bp, count(*) AS n_beneficiaries,
        (sum(cents)::BIGINT * 0.01)::DECIMAL(18, 2) AS cost_eur
    FROM bonuses
    GROUP BY ALL
)
SELECT c.business_unit, n_beneficiaries, budget_eur, max(rate_bp)::INTEGER AS rate_bp,
    arg_max(cost_eur, c.rate_bp) AS cost_eur
FROM costs c
JOIN budgets b ON b.business_unit IS NOT DISTINCT FROM c.business_unit
WHERE c.cost_eur <= budget_eur OR c.rate_bp = 0
GROUP BY ALL
