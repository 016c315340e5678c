-- Keys listed more than once in a snapshot, and the dwellings counted too often.
WITH repeated AS (
    SELECT parcel_dim_id, base_year, count(*) AS listings,
           count(DISTINCT [county_name, hct_station_area_vision_2050]) AS variants
    FROM parcel_dim
    GROUP BY ALL
    HAVING listings > 1
)
SELECT parcel_dim_id, base_year, listings, variants, count(fact_id) AS fact_rows,
       coalesce(sum(hu), 0) * (listings - 1) AS excess_housing_units
FROM repeated LEFT JOIN (SELECT * FROM prescribed_facts WHERE year BETWEEN 2010 AND 2023) USING (parcel_dim_id, base_year)
GROUP BY parcel_dim_id, base_year, listings, variants
