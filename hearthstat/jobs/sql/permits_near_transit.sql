-- Permitted dwellings per year of issue, county and Region, with the station areas' share of the net.
WITH permits AS (
    SELECT DISTINCT *, year(issued_on)::INT AS year, if(year(issued_on) < 2018, 2014, 2018) AS own_snapshot
    FROM building_permits
    WHERE issued_on IS NOT NULL AND permit_type IN ('new', 'demolition')
),
places AS (
    SELECT parcel_id, base_year, min(county_name) AS county,
           bool_or(hct_station_area_vision_2050 = 'in station area') AS inside
    FROM parcel_dim
    WHERE base_year IN (2014, 2018)
    GROUP BY ALL
),
placed AS (
    SELECT *, abs(coalesce(dwellings, 0)::BIGINT) * if(permit_type = 'new', 1, -1) AS net
    FROM permits LEFT JOIN places USING (parcel_id)
    QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY base_year <> own_snapshot) = 1
)
SELECT year, geography, count(*) AS permit_count,
       sum(greatest(net, 0))::BIGINT AS new_units, sum(greatest(-net, 0))::BIGINT AS demolished_units,
       sum(net)::BIGINT AS net_units, sum(if(inside, net, 0))::BIGINT AS net_in_hct,
       net_in_hct::DOUBLE / net_units AS in_hct_per
FROM (SELECT *, unnest([county, 'Region']) AS geography FROM placed)
GROUP BY year, geography
