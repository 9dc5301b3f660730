WITH rules AS {{standard_suites}}
SELECT *,
    CASE WHEN n_found = 0 THEN 'OK' WHEN weight >= 15 THEN 'ERREUR' ELSE 'WARNING' END AS status,
    (100 - sum(if(n_found > 0, weight, 0)) OVER ())::INTEGER AS score,
    score < 80 AS blocking,
    (SELECT count(*) FROM rules)::INTEGER AS rules_total,
    (SELECT count(*) FROM rules WHERE success)::INTEGER AS rules_passed
FROM {{weighted_checks}}
