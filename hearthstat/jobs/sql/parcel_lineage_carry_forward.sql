-- The dwellings of 2017 after all dated links, followed one link at a time.
WITH RECURSIVE opening AS (
    SELECT parcel_id, sum(hu) AS start_units
    FROM distinct_facts
    JOIN (SELECT parcel_dim_id, base_year, min(parcel_id) AS parcel_id FROM parcel_dim GROUP BY ALL)
        USING (parcel_dim_id, base_year)
    WHERE year = 2017 AND hu > 0 AND parcel_id IS NOT NULL
    GROUP BY parcel_id
),
links AS (
    SELECT *, area_share / sum(area_share) OVER (PARTITION BY parent_parcel_id, recorded_on) AS share
    FROM (SELECT DISTINCT * FROM parcel_links WHERE recorded_on IS NOT NULL AND area_share > 0)
),
steps AS (
    SELECT *, (
        SELECT min(later.recorded_on)
        FROM links later
        WHERE later.parent_parcel_id = links.child_parcel_id AND later.recorded_on > links.recorded_on
    ) AS next_day
    FROM links
),
holdings(parcel_id, leaves_on, units) AS (
    SELECT parcel_id, (SELECT min(recorded_on) FROM links WHERE parent_parcel_id = parcel_id), start_units FROM opening
    UNION ALL
    SELECT child_parcel_id, next_day, sum(units * share)
    FROM holdings JOIN steps ON parent_parcel_id = parcel_id AND recorded_on = leaves_on
    GROUP BY child_parcel_id, next_day
)
SELECT parcel_id, coalesce(any_value(start_units), 0) AS start_units, sum(units) AS housing_units
FROM holdings LEFT JOIN opening USING (parcel_id)
WHERE leaves_on IS NULL
GROUP BY parcel_id
HAVING housing_units > 0
