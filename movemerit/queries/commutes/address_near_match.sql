WITH unlisted AS (
    SELECT address, count(*) AS n_employees,
        regexp_replace(lower(address), '[^a-z0-9]', '', 'g') AS plain
    FROM employees
    ANTI JOIN gazetteer USING (address)
    WHERE address IS NOT NULL
    GROUP BY address
), listed AS (
    SELECT address AS matched_address, regexp_replace(lower(address), '[^a-z0-9]', '', 'g') AS plain
    FROM gazetteer
), near AS (
    SELECT address, matched_address, levenshtein(u.plain, l.plain)::INTEGER AS n_edits
    FROM unlisted u
    JOIN listed l ON length(l.plain) BETWEEN length(u.plain) - 1 AND length(u.plain) + 1
    WHERE u.plain <> '' AND l.plain <> '' AND n_edits <= 1
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY n_edits, matched_address) = 1
)
SELECT address, n_employees, matched_address, n_edits
FROM unlisted
LEFT JOIN near USING (address)
