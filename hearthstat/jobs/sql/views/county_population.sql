-- One population figure per county and year.
SELECT county, year, first(population ORDER BY series, row_id, cell_no) AS population
FROM spliced_series
WHERE county IS NOT NULL AND (series = 'intercensal' OR year > 2020)
GROUP BY ALL
