-- Every employee's rewards under each row of a relation "policies" (run_id, rate, minimum).
SELECT run_id, employee_id, nb_activities,
    geo_status = 'OK' AS eligible_prime,
    if(eligible_prime, round_even(gross_salary::DOUBLE * rate::DOUBLE * 100, 0) / 100, 0)
        ::DECIMAL(10, 2) AS prime_amount,
    declared_sport IS NOT NULL AND nb_activities >= minimum AS eligible_wellness,
    if(eligible_wellness, 5, 0) AS wellness_days,
    CASE WHEN eligible_prime AND eligible_wellness THEN 'Prime + Bien-être'
         WHEN eligible_prime THEN 'Prime uniquement'
         WHEN eligible_wellness THEN 'Bien-être uniquement'
         ELSE 'Aucun avantage' END AS reward_category,
    geo_status = 'ALERTE' AS geo_alert_prime,
    row_hash, '3.1.0' AS job_version
FROM policies, {{fingerprinted_inputs}}
JOIN {{validate_commutes}} USING (employee_id)
