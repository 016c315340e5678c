-- Each county's share of its region's yearly change, and its rank.
WITH changes AS (
    SELECT n.county, n.year, n.population - o.population AS population_chg
    FROM county_population n JOIN county_population o ON o.county = n.county AND o.year = n.year - 1
    WHERE n.population IS NOT NULL AND o.population IS NOT NULL
)
SELECT region_id, county, year, population_chg,
       sum(population_chg) OVER (PARTITION BY region_id, year) AS region_chg,
       population_chg / (region_chg + 0) AS growth_share,
       rank() OVER (PARTITION BY region_id, year ORDER BY population_chg DESC)::INT AS growth_rank
FROM changes JOIN region_members USING (county)
