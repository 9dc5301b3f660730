WITH applied AS (
    SELECT *,
        distance_km <= walk_limit_km + CASE i.transport_mode WHEN 'Marche/running' THEN 0
            WHEN 'Vélo/Trottinette/Autres' THEN 10 END AS believed,
        round_even(gross_salary::DOUBLE * (rate_pct / 100) * 100, 0)::BIGINT AS cents
    FROM (VALUES (3), (5), (7), (10)) rates (rate_pct),
        (VALUES (10), (15), (20)) minimums (min_activities),
        (VALUES (10), (15), (20)) limits (walk_limit_km),
        {{fingerprinted_inputs}} i
    JOIN (SELECT employee_id, distance_km FROM {{validate_commutes}}) USING (employee_id)
)
SELECT rate_pct, min_activities, walk_limit_km, business_unit, count(*) AS n_employees,
    count(*) FILTER (believed) AS n_prime,
    count(declared_sport) FILTER (nb_activities >= min_activities) AS n_wellness,
    (coalesce(sum(cents) FILTER (believed), 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS total_cost_eur,
    count(*) FILTER (NOT believed) AS n_geo_alerts
FROM applied
GROUP BY ALL
