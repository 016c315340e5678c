-- The first housing total per county and year.
SELECT county, year, first(number ORDER BY row_id, cell_no) AS housing_units
FROM housing_cells
WHERE filter_code = '1' AND county IS NOT NULL AND measure = 'total'
GROUP BY ALL
