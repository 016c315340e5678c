-- The relative errors of straight lines fitted from 2010 to 2019, per later year.
WITH lines AS (
    SELECT county, max(year) AS last_year,
           regr_intercept(population, year) AS intercept, regr_slope(population, year) AS slope
    FROM county_population
    WHERE year BETWEEN 2010 AND 2019 AND population IS NOT NULL
    GROUP BY county
    HAVING count(*) >= 3
)
SELECT year, count(*) AS counties, avg(miss) AS bias, avg(abs(miss)) AS mean_error
FROM (
    SELECT year, greatest(intercept + slope * year, 0) / population - 1 AS miss
    FROM county_population JOIN lines USING (county)
    WHERE year BETWEEN 2020 AND last_year + 5 AND population > 0
)
GROUP BY year
