SELECT * EXCLUDE (first_created_at) FROM {{run_figures}}
