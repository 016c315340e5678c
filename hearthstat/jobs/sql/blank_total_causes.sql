-- The facts of the transit report that lack a measure.
SELECT DISTINCT year, county, zone_class, parcel_dim_id, fact_id, measure
FROM report_facts UNPIVOT INCLUDE NULLS (amount FOR measure IN (pop, hu, hh))
WHERE amount IS NULL
