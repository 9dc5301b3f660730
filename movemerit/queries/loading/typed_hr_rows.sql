-- Every delivered HR row with its parsed values and its rank among the rows of its id.
WITH spelt AS (
    SELECT *,
        [regexp_replace(text, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1')
         FOR text IN [date_naissance, date_embauche]] AS iso
    FROM hr_rows
), parsed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN TRY_CAST(text[:10] AS DATE) END
         FOR text IN iso] AS dates
    FROM spelt
)
SELECT * EXCLUDE (iso, dates),
    dates[1] AS birth_date,
    dates[2] AS hire_date,
    CASE WHEN regexp_full_match(salaire_brut, '[0-9]{1,8}(\.[0-9]{1,2})?')
         THEN nullif(TRY_CAST(salaire_brut AS DECIMAL(10, 2)), 0) END AS gross_salary,
    row_number() OVER (PARTITION BY id_salarie ORDER BY source_file, source_row) AS nth
FROM parsed
