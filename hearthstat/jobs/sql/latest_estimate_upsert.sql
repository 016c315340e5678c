-- Each parcel's estimate per year from the newest release that has one.
SELECT parcel_dim_id, estimate_year, ofm_vintage, count(*) AS fact_count,
       if(bool_or(total_pop IS NULL), NULL, sum(total_pop)) AS total_pop,
       if(bool_or(housing_units IS NULL), NULL, sum(housing_units)) AS housing_units,
       if(bool_or(occupied_housing_units IS NULL), NULL, sum(occupied_housing_units)) AS occupied_housing_units
FROM (SELECT DISTINCT * FROM parcel_facts WHERE parcel_dim_id IS NOT NULL)
GROUP BY parcel_dim_id, estimate_year, ofm_vintage
QUALIFY ofm_vintage = max(ofm_vintage) OVER (PARTITION BY parcel_dim_id, estimate_year)
