WITH marked AS (
    SELECT *,
        row_number() OVER career = 1
            OR reward_category IS DISTINCT FROM lag(reward_category) OVER career
            OR prime_amount IS DISTINCT FROM lag(prime_amount) OVER career
            OR wellness_days IS DISTINCT FROM lag(wellness_days) OVER career AS opens
    FROM rewards
    WINDOW career AS (PARTITION BY employee_id ORDER BY created_at, run_id)
), numbered AS (
    SELECT *,
        (count(*) FILTER (opens) OVER (PARTITION BY employee_id ORDER BY created_at, run_id))
            ::INTEGER AS spell_no
    FROM marked
)
SELECT employee_id, spell_no, reward_category, prime_amount, wellness_days,
    min(run_id) FILTER (opens) AS first_run_id,
    min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY employee_id ORDER BY spell_no) AS valid_to,
    count(*) AS n_runs
FROM numbered
GROUP BY employee_id, spell_no, reward_category, prime_amount, wellness_days
