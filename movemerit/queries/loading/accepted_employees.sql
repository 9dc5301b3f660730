SELECT id_salarie AS employee_id, nom AS last_name, prenom AS first_name, birth_date, hire_date,
    adresse AS address, type_contrat AS contract_type, bu AS business_unit, gross_salary,
    moyen_deplacement AS transport_mode
FROM {{typed_hr_rows}}
WHERE nth = 1
    AND length(id_salarie) <= 32 AND length(nom) <= 128 AND length(prenom) <= 128
    AND coalesce(length(type_contrat), 0) <= 16
    AND coalesce(length(bu), 0) <= 64
    AND coalesce(length(moyen_deplacement), 0) <= 64
    AND (coalesce(salaire_brut, '') = '' OR gross_salary IS NOT NULL)
