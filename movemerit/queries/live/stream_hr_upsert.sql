SELECT id_salarie AS employee_id, source_file, source_row, nom, prenom, adresse, salaire_brut,
    moyen_deplacement, count(*) OVER same_id - 1 AS n_dropped,
    count(DISTINCT (salaire_brut, moyen_deplacement)) OVER same_id > 1 AS conflicting
FROM hr_rows
WHERE id_salarie IS NOT NULL
WINDOW same_id AS (PARTITION BY id_salarie)
QUALIFY row_number() OVER (PARTITION BY id_salarie ORDER BY source_file, source_row) = 1
