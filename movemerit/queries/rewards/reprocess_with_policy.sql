WITH policies (run_id, rate, minimum) AS (VALUES ('rate_7', 0.07, 15), ('minimum_10', 0.05, 10))
SELECT * FROM {{decided_rewards}}
