SELECT DISTINCT *
FROM {{personal_records}}
WHERE employee_id IN (SELECT employee_id FROM privacy_requests WHERE request_kind = 'access')
