-- The year of every current population cell.
SELECT row_id, cell_no, heading, year FROM postcensal_cells
