WITH known AS (
    SELECT 'moyen_deplacement' AS column_name, valid_mode AS label FROM {{valid_modes}}
    UNION ALL
    SELECT unnest(['pratique_sport', 'sport_type']), sport_type FROM sport_catalog
), strange AS (
    SELECT column_name, label, count(*) AS n_rows
    FROM (
        SELECT 'moyen_deplacement' AS column_name, moyen_deplacement AS label FROM hr_rows
        UNION ALL SELECT 'pratique_sport', pratique_sport FROM sport_rows
        UNION ALL SELECT 'sport_type', sport_type FROM activities
    )
    ANTI JOIN known USING (column_name, label)
    WHERE label IS NOT NULL
    GROUP BY ALL
), pairs AS (
    -- levenshtein counts bytes here, so each pair is respelt with one ASCII sign per character.
    SELECT column_name, s.label, k.label AS suggestion,
        lower(trim(s.label, ' ')) AS typed, lower(trim(k.label, ' ')) AS meant,
        array_to_string(list_distinct(regexp_extract_all(typed || meant, '(?s).')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS signs
    FROM strange s
    JOIN known k USING (column_name)
), near AS (
    SELECT column_name, label, suggestion,
        levenshtein(translate(typed, letters, signs), translate(meant, letters, signs))::INTEGER
            AS n_edits
    FROM pairs
    WHERE n_edits <= 2
    QUALIFY row_number() OVER (PARTITION BY column_name, label ORDER BY n_edits, suggestion) = 1
)
SELECT * FROM strange LEFT JOIN near USING (column_name, label)
