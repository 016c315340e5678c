-- Dwellings in the zone as reported, and restated on the 2018 boundaries.
WITH redrawn AS (
    SELECT parcel_id, bool_or(hct_station_area_vision_2050 IS NOT DISTINCT FROM 'in station area') AS in_2018
    FROM parcel_dim
    WHERE base_year = 2018
    GROUP BY parcel_id
),
totals AS (
    SELECT year, county, coalesce(sum(hu) FILTER (is_in), 0) AS hu_reported,
           coalesce(sum(hu) FILTER (if(base_year = 2014, coalesce(in_2018, is_in), is_in)), 0) AS hu_restated
    FROM report_facts LEFT JOIN redrawn USING (parcel_id)
    GROUP BY ALL
)
SELECT *, hu_restated - hu_reported AS boundary_effect,
       hu_restated - lag(hu_restated) OVER (PARTITION BY county ORDER BY year) AS restated_chg
FROM totals
