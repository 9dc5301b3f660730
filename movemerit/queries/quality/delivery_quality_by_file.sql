SELECT source_file, count(*) AS n_rows,
    count(*) FILTER (nth > 1) AS n_duplicate_ids,
    count(*) FILTER (gross_salary IS NULL) AS n_invalid_salary,
    count(*) FILTER (valid_mode IS NULL) AS n_unknown_mode,
    count(*) FILTER (hire_date > DATE '2026-02-28') AS n_future_hire,
    100 - if(n_duplicate_ids > 0, 20, 0) - if(n_invalid_salary > 0, 20, 0)
        - if(n_unknown_mode > 0, 5, 0) - if(n_future_hire > 0, 5, 0) AS score,
    score < 80 AS blocking
FROM {{typed_hr_rows}}
LEFT JOIN {{valid_modes}} ON valid_mode = moyen_deplacement
GROUP BY source_file
