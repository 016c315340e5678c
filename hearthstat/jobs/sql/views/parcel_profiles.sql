-- One county and side of the zone per listed key.
SELECT parcel_dim_id, base_year, min(county_name) AS county,
       bool_or(hct_station_area_vision_2050 IS NOT DISTINCT FROM 'in station area') AS in_hct
FROM parcel_dim
GROUP BY ALL
