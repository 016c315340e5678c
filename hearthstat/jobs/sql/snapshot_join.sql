-- Each parcel's yearly contribution under its snapshot's county and zone class.
WITH listings AS (
    SELECT parcel_dim_id, base_year, county_name AS county,
           CASE hct_station_area_vision_2050 WHEN 'in station area' THEN 'in' WHEN 'not in station area' THEN 'out'
                ELSE 'other' END AS zone_class
    FROM parcel_dim
)
SELECT parcel_dim_id, year, base_year, county, zone_class, count(*) AS fact_rows,
       if(bool_or(pop IS NULL), NULL, sum(pop)) AS pop,
       if(bool_or(hu IS NULL), NULL, sum(hu)) AS hu,
       if(bool_or(hh IS NULL), NULL, sum(hh)) AS hh
FROM prescribed_facts LEFT JOIN listings USING (parcel_dim_id, base_year)
GROUP BY ALL
