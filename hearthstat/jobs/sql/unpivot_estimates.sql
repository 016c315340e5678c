-- The closed population sheet with one row per cell.
SELECT row_id, county, heading, cell_text FROM intercensal_cells
