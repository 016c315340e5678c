-- The first figure per county and year in the current population sheet.
SELECT county, year, first(number ORDER BY row_id, cell_no) AS population
FROM postcensal_cells
WHERE filter_code = '1' AND county IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
