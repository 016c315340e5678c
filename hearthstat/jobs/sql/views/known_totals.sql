-- Each place's housing total in the years where a cell holds a number.
SELECT county, jurisdiction, year, first(number ORDER BY row_id, cell_no) AS total
FROM housing_cells
WHERE filter_code IN ('1', '2', '3', '4') AND county IS NOT NULL AND jurisdiction IS NOT NULL
  AND measure = 'total' AND number IS NOT NULL
GROUP BY ALL
