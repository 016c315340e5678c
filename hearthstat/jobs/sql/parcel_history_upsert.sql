-- Every version of every parcel, from all snapshots at once.
WITH states AS (
    SELECT parcel_id, base_year,
           {'county': min(county_name), 'tract_id': min(tract_id), 'land_use': min(land_use),
            'hct': min(hct_station_area_vision_2050)} AS state
    FROM parcel_dim WHERE parcel_id IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT * FROM (SELECT DISTINCT parcel_id FROM states),
                  (SELECT DISTINCT base_year FROM states WHERE base_year IN (2014, 2018))
),
turns AS (
    SELECT * FROM states FULL JOIN expected USING (parcel_id, base_year)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY parcel_id ORDER BY base_year)
)
SELECT parcel_id, base_year AS valid_from, lead(base_year) OVER years AS valid_to,
       lead(if(state IS NULL, 'delisted', 'changed')) OVER years AS end_reason, state.*
FROM turns
WINDOW years AS (PARTITION BY parcel_id ORDER BY base_year)
QUALIFY state IS NOT NULL
