-- Dwellings gained and lost per year, county and side of the zone.
WITH stocks AS (
    SELECT parcel_dim_id, base_year, year, if(bool_or(hu IS NULL), NULL, sum(hu)) AS hu
    FROM distinct_facts
    WHERE year BETWEEN 2010 AND 2023
    GROUP BY ALL
),
changes AS (
    SELECT n.parcel_dim_id, n.base_year, n.year, n.hu - o.hu AS change
    FROM stocks n JOIN stocks o ON o.parcel_dim_id = n.parcel_dim_id AND o.year = n.year - 1
    WHERE n.year <> 2018 AND change IS NOT NULL
)
SELECT year, county, in_hct, count(*) AS parcel_count, sum(greatest(change, 0)) AS units_gained,
       sum(greatest(-change, 0)) AS units_lost, sum(change) AS net_change
FROM changes JOIN parcel_profiles USING (parcel_dim_id, base_year)
GROUP BY ALL
