-- Both county population series, without the overlap year of the current one.
SELECT 'intercensal' AS series, row_id, cell_no, county, year, number AS population FROM intercensal_cells
UNION ALL
SELECT 'postcensal', row_id, cell_no, county, year, number FROM postcensal_cells WHERE filter_code = '1' AND year <> 2020
