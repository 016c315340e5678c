-- The number in every current population cell.
SELECT row_id, cell_no, cell_text, number FROM postcensal_cells
