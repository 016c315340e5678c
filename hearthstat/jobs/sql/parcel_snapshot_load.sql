-- One listing per key, with mended labels, the values that its rows agree on, and its status.
WITH mended AS (
    SELECT parcel_dim_id, base_year, parcel_id, city_name, tract_id, land_use, lot_sqft,
           [hct_station_area_vision_2050, hct_station_area_current, hct_frequent_bus_area] AS delivered,
           [translate(trim(label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR label IN list_append(delivered, county_name)] AS plain,
           [if(plain[n] IN ('in station area', 'not in station area'), plain[n], delivered[n])
            FOR n IN [1, 2, 3]] AS zones,
           if(plain[4] IN ('king', 'kitsap', 'pierce', 'snohomish'), upper(plain[4][1]) || plain[4][2:], county_name)
               AS county,
           zones IS DISTINCT FROM delivered OR county IS DISTINCT FROM county_name AS was_mended
    FROM parcel_dim
),
gathered AS (
    SELECT parcel_dim_id, base_year, count(*) AS listings, count(*) FILTER (was_mended) AS mended_rows,
           list_distinct(list(parcel_id)) AS ids, list_distinct(list(county)) AS counties,
           list_distinct(list(city_name)) AS cities, list_distinct(list(tract_id)) AS tracts,
           list_distinct(list(land_use)) AS uses, list_distinct(list(lot_sqft)) AS lots,
           list_distinct(list(zones[1])) AS planned, list_distinct(list(zones[2])) AS served,
           list_distinct(list(zones[3])) AS bus
    FROM mended
    GROUP BY parcel_dim_id, base_year
)
SELECT parcel_dim_id, base_year,
       if(len(ids) = 1, ids[1], NULL) AS parcel_id, if(len(counties) = 1, counties[1], NULL) AS county_name,
       if(len(cities) = 1, cities[1], NULL) AS city_name, if(len(tracts) = 1, tracts[1], NULL) AS tract_id,
       if(len(uses) = 1, uses[1], NULL) AS land_use, if(len(lots) = 1, lots[1], NULL) AS lot_sqft,
       if(len(planned) = 1, planned[1], NULL) AS hct_station_area_vision_2050,
       if(len(served) = 1, served[1], NULL) AS hct_station_area_current,
       if(len(bus) = 1, bus[1], NULL) AS hct_frequent_bus_area,
       listings, mended_rows,
       CASE WHEN greatest(len(ids), len(counties), len(cities), len(tracts), len(uses), len(lots),
                          len(planned), len(served), len(bus)) > 1 THEN 'conflict'
            WHEN len(counties) = 1 AND planned[1] IN ('in station area', 'not in station area') THEN 'accepted'
            ELSE 'incomplete' END AS status
FROM gathered
