-- Each region's dwellings per year and type.
SELECT region_id, year, variable, sum(estimate) AS estimate
FROM county_stock UNPIVOT (estimate FOR variable IN (sf, mf, mh, total)) JOIN region_members USING (county)
GROUP BY ALL
