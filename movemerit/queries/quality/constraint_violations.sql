WITH tests AS (
    SELECT 'hr_rows' AS source_table, source_file || '#' || source_row AS row_ref, [
        if(id_salarie IS NULL, 'not_null id_salarie', NULL),
        if(nom IS NULL, 'not_null nom', NULL),
        if(prenom IS NULL, 'not_null prenom', NULL),
        if(length(id_salarie) > 32, 'too_long id_salarie', NULL),
        if(length(nom) > 128, 'too_long nom', NULL),
        if(length(prenom) > 128, 'too_long prenom', NULL),
        if(length(type_contrat) > 16, 'too_long type_contrat', NULL),
        if(length(bu) > 64, 'too_long bu', NULL),
        if(length(moyen_deplacement) > 64, 'too_long moyen_deplacement', NULL),
        if(count(id_salarie) OVER (PARTITION BY id_salarie) > 1, 'duplicate_key id_salarie', NULL),
        if(salaire_brut <> '' AND gross_salary IS NULL, 'check salaire_brut', NULL)
    ] AS faults
    FROM {{typed_hr_rows}}
    UNION ALL
    SELECT 'sport_rows', source_file || '#' || source_row, [
        if(id_salarie IS NULL, 'not_null id_salarie', NULL),
        if(length(id_salarie) > 32, 'too_long id_salarie', NULL),
        if(length(pratique_sport) > 64, 'too_long pratique_sport', NULL),
        if(count(id_salarie) OVER (PARTITION BY id_salarie) > 1, 'duplicate_key id_salarie', NULL)
    ]
    FROM sport_rows
    UNION ALL
    SELECT 'activities', activity_id::VARCHAR, [
        if(end_date IS NULL, 'not_null end_date', NULL),
        if(length(employee_id) > 32, 'too_long employee_id', NULL),
        if(length(sport_type) > 64, 'too_long sport_type', NULL),
        if(count(*) OVER (PARTITION BY activity_id) > 1, 'duplicate_key activity_id', NULL),
        if(elapsed_seconds < 0, 'check elapsed_seconds', NULL),
        if(end_date < start_date, 'check end_date', NULL)
    ]
    FROM activities
)
SELECT DISTINCT source_table, row_ref,
    split_part(fault, ' ', 1) AS rule_name, split_part(fault, ' ', 2) AS column_name
FROM (SELECT source_table, row_ref, unnest(faults) AS fault FROM tests)
WHERE fault IS NOT NULL
