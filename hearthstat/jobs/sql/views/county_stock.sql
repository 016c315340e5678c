-- Dwellings by type for the rows named like a county, as the housing report reads them.
SELECT left(jurisdiction, -7) AS county, year,
       first(coalesce(whole, 0) ORDER BY row_id, cell_no) FILTER (measure = 'sf') AS sf,
       first(coalesce(whole, 0) ORDER BY row_id, cell_no) FILTER (measure = 'mf') AS mf,
       first(coalesce(whole, 0) ORDER BY row_id, cell_no) FILTER (measure = 'mh') AS mh,
       first(coalesce(whole, 0) ORDER BY row_id, cell_no) FILTER (measure = 'total') AS total
FROM housing_cells
WHERE jurisdiction LIKE '% County' AND year IS NOT NULL
GROUP BY jurisdiction, year
