-- Each county's published population beside the sum of its places.
SELECT county, year,
       first(number ORDER BY row_id, cell_no) FILTER (filter_code = '1') AS county_pop,
       coalesce(sum(number) FILTER (filter_code <> '1'), 0) AS place_pop,
       county_pop - place_pop AS gap,
       count(*) FILTER (filter_code <> '1' AND number IS NULL) AS missing_cells,
       CASE WHEN county_pop IS NULL THEN 'no_total' WHEN abs(gap) < 0.5 THEN 'ok' ELSE 'mismatch' END AS status
FROM postcensal_cells
WHERE county IS NOT NULL AND year IS NOT NULL AND filter_code IN ('1', '2', '4')
GROUP BY county, year
