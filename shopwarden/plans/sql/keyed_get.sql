SELECT row_key, qualifier, cell_value FROM {{live_cells}}
WHERE row_key IN (SELECT user_id FROM violation_history)
