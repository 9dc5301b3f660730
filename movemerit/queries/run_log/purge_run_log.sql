SELECT * FROM run_log WHERE run_date >= TIMESTAMP '2023-02-28 02:00:00'
