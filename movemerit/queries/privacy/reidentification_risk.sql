WITH look_alikes AS (
    SELECT business_unit, count(*) AS n
    FROM employees
    JOIN {{employee_years}} USING (employee_id)
    GROUP BY business_unit, contract_type, coalesce(years_old, 0), coalesce(years_served, 0)
)
SELECT business_unit, sum(n)::BIGINT AS n_employees, count(*) AS n_groups,
    count(*) FILTER (n = 1) AS n_alone, sum(if(n < 5, n, 0))::BIGINT AS n_at_risk,
    n_employees < 5 AS unit_too_small
FROM look_alikes
GROUP BY business_unit
