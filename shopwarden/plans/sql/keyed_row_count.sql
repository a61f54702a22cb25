SELECT count(DISTINCT row_key) AS row_count, count(*) AS cells FROM {{live_cells}}
