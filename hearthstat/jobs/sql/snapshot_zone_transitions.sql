-- Parcels per county by their state in both snapshots.
WITH states AS (
    SELECT parcel_id, base_year, min(county_name) AS county,
           CASE count(*) WHEN count(*) FILTER (hct_station_area_vision_2050 = 'in station area') THEN 'in'
                         WHEN count(*) FILTER (hct_station_area_vision_2050 = 'not in station area') THEN 'out'
                         ELSE 'unclear' END AS state
    FROM parcel_dim
    WHERE parcel_id IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(n.county, o.county) AS county, coalesce(o.state, 'absent') AS state_2014,
       coalesce(n.state, 'absent') AS state_2018, count(*) AS parcel_count
FROM (SELECT * FROM states WHERE base_year = 2014) o
FULL JOIN (SELECT * FROM states WHERE base_year = 2018) n USING (parcel_id)
GROUP BY ALL
