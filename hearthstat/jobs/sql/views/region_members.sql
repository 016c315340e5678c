-- Each region's counties, once.
SELECT DISTINCT region_id, county FROM region_counties
