-- Population, change and growth fraction of the four counties and their Region.
WITH counties AS (SELECT * FROM spliced_series WHERE county IN ('King', 'Kitsap', 'Pierce', 'Snohomish')),
with_total AS (
    SELECT county AS geography, year, series, population, row_id, cell_no FROM counties
    UNION ALL
    SELECT 'Region', year, series, if(bool_or(population IS NULL), NULL, sum(population)), 0, 0
    FROM counties
    GROUP BY year, series
)
SELECT year, geography, population,
       round_even(population - lag(population) OVER years, 0) + 0 AS population_chg,
       population_chg / (population + 0) AS population_per
FROM with_total
WINDOW years AS (PARTITION BY geography ORDER BY year, series, row_id, cell_no)
