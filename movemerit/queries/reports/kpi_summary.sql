WITH figures AS (
    SELECT count(*) AS n, count(*) FILTER (eligible_prime) AS n_prime,
        count(*) FILTER (geo_alert_prime) AS n_alerts,
        count(*) FILTER (eligible_wellness) AS n_wellness,
        count(*) FILTER (eligible_prime AND eligible_wellness) AS n_both,
        coalesce(sum(prime_amount), 0) AS cost,
        coalesce(round_even((cost * 100)::BIGINT / nullif(n_prime, 0), 0), 0)::BIGINT * 0.01 AS mean
    FROM employees
    LEFT JOIN {{last_snapshot}} USING (employee_id)
)
SELECT unnest(range(1, 12))::INTEGER AS row_no,
    unnest(['Total salariés', 'Éligibles prime 5 %', 'dont alertes géo exclues',
            'Éligibles bien-être', 'Éligibles DEUX avantages', 'Coût total primes/an',
            'Prime moyenne/bénéf.', 'Score Data Quality', 'Expectations passées', 'Version',
            'Run ID']) AS indicator,
    unnest([n::VARCHAR, n_prime::VARCHAR, n_alerts::VARCHAR, n_wellness::VARCHAR, n_both::VARCHAR,
            cost::VARCHAR, mean::VARCHAR, coalesce(score, 0)::VARCHAR,
            coalesce(rules_passed || '/' || rules_total, '0/0'), '3.1.0',
            '20260101020000']) AS value_text,
    unnest(['personnes', 'personnes', 'personnes', 'personnes', 'personnes', 'EUR', 'EUR', '/100',
            'checks', '', '']) AS unit
FROM figures
LEFT JOIN {{fetch_dq_reports}} ON run_id = '20260101020000'
