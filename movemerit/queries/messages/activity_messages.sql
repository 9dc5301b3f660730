WITH parts AS (
    SELECT DISTINCT activity_id, employee_id, first_name, last_name, comment_text,
        greatest(elapsed_seconds, 0) // 60 AS total_minutes,
        if(total_minutes >= 60, printf('%dh%02d', total_minutes // 60, total_minutes % 60),
           total_minutes || ' min') AS duration,
        printf('%.1f', coalesce(distance_m, 0) / 1000) AS km,
        coalesce(lead_in, 'Activité réalisée —') AS opening,
        coalesce(emoji, '🏅') AS picture
    FROM activities
    JOIN employees USING (employee_id)
    LEFT JOIN sport_catalog USING (sport_type)
)
SELECT activity_id, employee_id, duration,
    concat('*', first_name, ' ', last_name, '* — *', opening, '* ',
        if(km::DOUBLE > 0, concat('*', km, ' km* en *', duration, '* !'),
           concat('*', duration, '* d''effort !')),
        ' Quelle énergie ! ', picture, ' 🔥',
        if(comment_text <> '', concat(chr(10), '_', comment_text, '_'), '')) AS message
FROM parts
