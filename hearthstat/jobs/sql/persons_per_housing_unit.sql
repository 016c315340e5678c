-- Persons per dwelling, and dwellings added per new resident.
SELECT county, year, population, housing_units, population / (housing_units + 0) AS persons_per_unit,
       population - lag(population) OVER years + 0 AS population_chg,
       housing_units - lag(housing_units) OVER years AS housing_chg,
       housing_chg / population_chg AS units_per_new_resident
FROM county_population JOIN published_housing USING (county, year)
WHERE population IS NOT NULL AND housing_units IS NOT NULL
WINDOW years AS (PARTITION BY county ORDER BY year)
