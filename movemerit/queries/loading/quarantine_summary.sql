WITH known AS (SELECT employee_id AS known_id FROM {{accepted_employees}}),
judged (table_name, reason) AS (
    SELECT 'employees',
        CASE WHEN id_salarie IS NULL THEN 'not_null:employee_id'
             WHEN nth > 1 THEN 'duplicate_key:employee_id'
             WHEN nom IS NULL THEN 'not_null:last_name'
             WHEN prenom IS NULL THEN 'not_null:first_name'
             WHEN length(id_salarie) > 32 THEN 'too_long:employee_id'
             WHEN length(nom) > 128 THEN 'too_long:last_name'
             WHEN length(prenom) > 128 THEN 'too_long:first_name'
             WHEN length(type_contrat) > 16 THEN 'too_long:contract_type'
             WHEN length(bu) > 64 THEN 'too_long:business_unit'
             WHEN length(moyen_deplacement) > 64 THEN 'too_long:transport_mode'
             WHEN salaire_brut <> '' AND gross_salary IS NULL THEN 'check:gross_salary' END
    FROM {{typed_hr_rows}}
    UNION ALL
    SELECT 'employee_sports',
        CASE WHEN id_salarie IS NULL THEN 'not_null:employee_id'
             WHEN row_number() OVER (PARTITION BY id_salarie ORDER BY source_file, source_row) > 1
                 THEN 'duplicate_key:employee_id'
             WHEN length(id_salarie) > 32 THEN 'too_long:employee_id'
             WHEN length(pratique_sport) > 64 THEN 'too_long:declared_sport'
             WHEN known_id IS NULL THEN 'foreign_key:employee_id' END
    FROM sport_rows
    LEFT JOIN known ON known_id = id_salarie
    UNION ALL
    SELECT 'activities',
        CASE WHEN end_date IS NULL THEN 'not_null:end_date'
             WHEN end_date < start_date THEN 'check:end_date'
             WHEN elapsed_seconds < 0 THEN 'check:elapsed_seconds'
             WHEN length(sport_type) > 64 THEN 'too_long:sport_type'
             WHEN employee_id IS NOT NULL AND known_id IS NULL THEN 'foreign_key:employee_id' END
    FROM {{completed_activities}}
    LEFT JOIN known ON known_id = employee_id
)
SELECT table_name, reason, count(*) AS n_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL
