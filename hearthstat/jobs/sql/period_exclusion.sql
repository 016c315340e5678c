-- The current population figures without the overlap year.
SELECT row_id, cell_no, jurisdiction, year, number AS population FROM postcensal_cells WHERE year <> 2020
