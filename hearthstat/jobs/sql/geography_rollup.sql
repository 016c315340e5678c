-- Yearly totals for the region, counties, cities and tracts.
SELECT year,
       CASE grouping(county, city_name, tract_id) WHEN 0 THEN 'tract' WHEN 1 THEN 'city' WHEN 3 THEN 'county'
            ELSE 'region' END AS geo_level,
       county, city_name AS city, tract_id,
       round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 0) AS pop,
       round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
       round_even(if(bool_or(hh IS NULL), NULL, sum(hh)), 0) AS hh,
       round_even(if(bool_or(is_in AND hu IS NULL), NULL, sum(hu) FILTER (is_in)), 0) AS hu_in_hct
FROM report_facts
GROUP BY year, ROLLUP (county, city_name, tract_id)
