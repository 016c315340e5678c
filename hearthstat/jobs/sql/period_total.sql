-- Each region's population per series and year.
SELECT region_id, series, year, if(bool_or(population IS NULL), NULL, sum(population)) AS population
FROM spliced_series JOIN region_members USING (county)
GROUP BY ALL
