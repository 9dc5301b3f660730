WITH RECURSIVE people AS (
    SELECT employee_id, birth_date,
        nullif(lower(trim(first_name, ' ')), '') AS first_name,
        nullif(lower(trim(last_name, ' ')), '') AS last_name,
        nullif(lower(trim(address, ' ')), '') AS address
    FROM employees
), links AS (
    SELECT a.employee_id AS one, b.employee_id AS other
    FROM people a
    JOIN people b USING (first_name)
    WHERE if(a.last_name = b.last_name, 1, 0) + if(a.birth_date = b.birth_date, 1, 0)
        + if(a.address = b.address, 1, 0) >= 2
), reachable (employee_id, reached) AS (
    SELECT employee_id, employee_id FROM people
    UNION
    SELECT employee_id, other FROM reachable JOIN links ON one = reached
)
SELECT employee_id, min(reached) AS person_id, count(*) AS n_records
FROM reachable
GROUP BY employee_id
