SELECT table_name, count(source_table) AS rows_before,
    count(erased) AS rows_erased,
    count(source_table) FILTER (erased IS NULL) AS rows_after,
    count(DISTINCT employee_id) FILTER (erased) AS ids_erased,
    count(DISTINCT employee_id) FILTER (erased IS NULL) AS ids_after
FROM (SELECT unnest(['employees', 'employee_sports', 'activities', 'rewards']) AS table_name)
LEFT JOIN {{personal_records}} ON source_table = table_name
LEFT JOIN (
    SELECT DISTINCT employee_id, true AS erased FROM privacy_requests WHERE request_kind = 'erase'
) USING (employee_id)
GROUP BY table_name
