SELECT row_number() OVER (ORDER BY start_date DESC, activity_id) AS row_no, *
FROM (SELECT DISTINCT * FROM activities)
ORDER BY row_no
