SELECT * FROM rewards WHERE run_id = '20260101020000'
