-- Population, change and growth fraction of every region's counties and their total.
WITH counties AS (SELECT * FROM spliced_series JOIN region_members USING (county)),
with_total AS (
    SELECT region_id, county AS geography, year, series, population, row_id, cell_no FROM counties
    UNION ALL
    SELECT region_id, 'Region', year, series, if(bool_or(population IS NULL), NULL, sum(population)), 0, 0
    FROM counties
    GROUP BY region_id, year, series
)
SELECT region_id, year, geography, population,
       round_even(population - lag(population) OVER years, 0) + 0 AS population_chg,
       population_chg / (population + 0) AS population_per
FROM with_total
WINDOW years AS (PARTITION BY region_id, geography ORDER BY year, series, row_id, cell_no)
