-- Each county's population beside its region's total.
SELECT region_id, series, year, county AS geography, if(bool_or(population IS NULL), NULL, sum(population)) AS population
FROM spliced_series JOIN region_members USING (county)
GROUP BY ALL
UNION ALL
SELECT region_id, series, year, 'Region', population FROM period_total
