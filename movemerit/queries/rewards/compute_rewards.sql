WITH policies (run_id, rate, minimum) AS (VALUES ('20260228020000', 0.05, 15))
SELECT * FROM {{decided_rewards}}
