WITH latest AS (
    SELECT * FROM privacy_requests
    WHERE request_kind = 'rectify'
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY requested_at DESC, request_id DESC) = 1
), corrected AS (
    SELECT employee_id, request_id IS NOT NULL AS rectified,
        if(rectified, new_address, e.address) AS address,
        if(rectified, new_transport_mode, e.transport_mode) AS transport_mode,
        if(rectified, new_gross_salary, e.gross_salary) AS gross_salary
    FROM employees e
    LEFT JOIN latest USING (employee_id)
), afterwards AS (
    WITH employees AS (SELECT * FROM corrected)
    SELECT employee_id, geo_status, prime_amount
    FROM {{validate_commutes}}
    JOIN {{compute_rewards}} USING (employee_id)
)
SELECT corrected.*, geo_status, earlier.prime_amount AS prime_before,
    afterwards.prime_amount AS prime_after
FROM corrected
JOIN afterwards USING (employee_id)
JOIN {{compute_rewards}} earlier USING (employee_id)
