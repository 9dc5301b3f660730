SELECT sha256(employee_id)[:16] AS pseudo_id, run_id, business_unit, nb_activities, eligible_prime,
    prime_amount, eligible_wellness, wellness_days, reward_category, row_hash, job_version,
    created_at
FROM rewards
JOIN employees USING (employee_id)
