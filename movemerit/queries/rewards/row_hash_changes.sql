SELECT employee_id, today.row_hash,
    CASE WHEN run_id IS NULL THEN 'new'
         WHEN today.row_hash = earlier.row_hash THEN 'same' ELSE 'changed' END AS change_kind
FROM {{fingerprinted_inputs}} today
LEFT JOIN {{last_snapshot}} earlier USING (employee_id)
