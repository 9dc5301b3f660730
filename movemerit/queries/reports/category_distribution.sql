SELECT run_id, reward_category, count(*) AS n_employees,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM rewards
GROUP BY run_id, reward_category
