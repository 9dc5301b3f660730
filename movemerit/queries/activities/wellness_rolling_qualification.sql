WITH counted AS (
    SELECT employee_id, start_date,
        count(activity_id) OVER (
            PARTITION BY employee_id ORDER BY epoch_us(start_date)
            RANGE BETWEEN 365 * 86400000000 - 1 PRECEDING AND CURRENT ROW) AS rolling
    FROM {{employee_activities}}
    WHERE declared_sport IS NOT NULL
)
SELECT employee_id, max(rolling) AS peak_count,
    min(start_date) FILTER (rolling >= 15) AS first_qualified_at,
    max(start_date) FILTER (rolling >= 15) AS last_qualified_at
FROM counted
GROUP BY employee_id
