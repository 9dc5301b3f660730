WITH authored AS (
    SELECT DISTINCT activity_id, employee_id, start_date, sport_type,
        e.last_name IS NOT NULL AS known,
        if(known, e.first_name, '') AS first_name,
        if(known, e.last_name, '') AS last_name,
        if(known, e.business_unit, '') AS business_unit
    FROM activities
    LEFT JOIN employees e USING (employee_id)
)
SELECT 'latest' AS pick,
    (row_number() OVER (ORDER BY start_date DESC, activity_id))::INTEGER AS seq, * EXCLUDE (known)
FROM authored
WHERE known
QUALIFY seq <= 3
UNION ALL
SELECT 'first', (row_number() OVER (ORDER BY activity_id))::INTEGER AS seq, * EXCLUDE (known)
FROM authored
QUALIFY seq <= 3
