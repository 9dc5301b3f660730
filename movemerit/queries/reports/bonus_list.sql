SELECT row_number() OVER (ORDER BY prime_amount DESC NULLS LAST, employee_id) AS row_no,
    employee_id, last_name, first_name, business_unit, contract_type, gross_salary, transport_mode,
    prime_amount, reward_category
FROM employees
JOIN {{last_snapshot}} USING (employee_id)
WHERE eligible_prime
ORDER BY row_no
