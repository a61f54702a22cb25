SELECT * FROM {{live_cells}}
