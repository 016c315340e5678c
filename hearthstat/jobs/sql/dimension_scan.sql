-- The snapshot rows and columns that the transit report reads.
SELECT parcel_dim_id, parcel_id, base_year, county_name AS county, hct_station_area_vision_2050 AS hct
FROM parcel_dim
WHERE base_year IN (2014, 2018)
