-- Each county's least-squares line since 2010, five years ahead.
WITH lines AS (
    SELECT county, count(*)::INT AS fitted_years, unnest(generate_series(max(year) + 1, max(year) + 5))::INT AS ahead,
           regr_intercept(population, year) AS intercept, regr_slope(population, year) AS slope
    FROM county_population
    WHERE year >= 2010 AND population IS NOT NULL
    GROUP BY county
    HAVING count(*) >= 3
)
SELECT county, ahead AS year, fitted_years, greatest(intercept + slope * ahead, 0) AS forecast FROM lines
