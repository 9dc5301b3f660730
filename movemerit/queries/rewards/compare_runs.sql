SELECT employee_id,
    CASE WHEN b.run_id IS NULL THEN 'added'
         WHEN a.run_id IS NULL THEN 'removed'
         WHEN a.row_hash IS DISTINCT FROM b.row_hash THEN 'inputs_changed'
         WHEN a.eligible_prime IS DISTINCT FROM b.eligible_prime
             OR a.prime_amount IS DISTINCT FROM b.prime_amount
             OR a.eligible_wellness IS DISTINCT FROM b.eligible_wellness
             OR a.wellness_days IS DISTINCT FROM b.wellness_days
             OR a.reward_category IS DISTINCT FROM b.reward_category
             OR a.geo_alert_prime IS DISTINCT FROM b.geo_alert_prime THEN 'outputs_changed'
         ELSE 'same' END AS change_kind,
    b.reward_category AS category_before, a.reward_category AS category_after,
    b.prime_amount AS amount_before, a.prime_amount AS amount_after,
    (coalesce(a.prime_amount, 0) - coalesce(b.prime_amount, 0))::DECIMAL(11, 2) AS cost_delta
FROM (SELECT * FROM rewards WHERE run_id = '20250401020000') b
FULL JOIN (SELECT * FROM rewards WHERE run_id = 'manual_20250409') a USING (employee_id)
