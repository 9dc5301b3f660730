WITH datasets (tiers, dataset, n_rows, names) AS (
    SELECT ['analyst'], 'employees_pseudo', count(*),
        (SELECT list(column_name) FROM (DESCRIBE FROM {{employees_pseudo}}))
    FROM {{employees_pseudo}}
    UNION ALL
    SELECT ['analyst'], 'rewards_pseudo', count(*),
        (SELECT list(column_name) FROM (DESCRIBE FROM {{rewards_pseudo}}))
    FROM {{rewards_pseudo}}
    UNION ALL
    SELECT ['analyst', 'manager'], 'kpi_by_bu', count(*),
        (SELECT list(column_name) FROM (DESCRIBE FROM {{kpi_by_bu}}))
    FROM {{kpi_by_bu}}
    UNION ALL
    SELECT ['analyst', 'manager'], 'kpi_global', count(*),
        (SELECT list(column_name) FROM (DESCRIBE FROM {{kpi_global}}))
    FROM {{kpi_global}}
)
SELECT unnest(tiers) AS tier, dataset, n_rows,
    array_to_string(list_sort(names), ',') AS column_names
FROM datasets
