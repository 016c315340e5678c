-- Each county's change since its row before.
SELECT *, round_even(population - lag(population) OVER years, 0) + 0 AS population_chg
FROM series_splice
WINDOW years AS (PARTITION BY county ORDER BY year, series, row_id, cell_no)
