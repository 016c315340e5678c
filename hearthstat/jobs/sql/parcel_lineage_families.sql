-- Families of parcels joined by any chain of links.
WITH RECURSIVE edges AS (
    SELECT parent_parcel_id AS one, child_parcel_id AS other FROM parcel_links
    UNION
    SELECT child_parcel_id, parent_parcel_id FROM parcel_links
),
reach(parcel_id, reached) AS (
    SELECT one, one FROM edges
    UNION
    SELECT other, reached FROM reach JOIN edges ON one = parcel_id WHERE reached < other
),
members AS (
    SELECT parcel_id, min(reached) AS family_id,
           parcel_id IN (SELECT parcel_id FROM parcel_dim WHERE base_year = 2014) AS in_2014,
           parcel_id IN (SELECT parcel_id FROM parcel_dim WHERE base_year = 2018) AS in_2018
    FROM reach
    GROUP BY parcel_id
)
SELECT parcel_id, family_id, count(*) OVER kin AS family_size,
       count(*) FILTER (in_2014) OVER kin AS parcels_2014, count(*) FILTER (in_2018) OVER kin AS parcels_2018
FROM members
WINDOW kin AS (PARTITION BY family_id)
