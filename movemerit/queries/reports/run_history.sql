SELECT row_number() OVER (ORDER BY created_at DESC, employee_id, run_id) AS row_no,
    run_id, employee_id, last_name, first_name, eligible_prime, prime_amount, eligible_wellness,
    wellness_days, nb_activities, reward_category, row_hash, job_version, created_at
FROM rewards
JOIN employees USING (employee_id)
ORDER BY row_no
