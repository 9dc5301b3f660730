-- Completed years of age and of service on 28 February 2026.
SELECT employee_id,
    year(age(TIMESTAMP '2026-02-28', birth_date::TIMESTAMP))::INTEGER AS years_old,
    year(age(TIMESTAMP '2026-02-28', hire_date::TIMESTAMP))::INTEGER AS years_served
FROM employees
