-- The dwellings of every family of parcels in 2017 and in 2018; null where a listed member has no figure.
WITH identities AS (SELECT parcel_dim_id, base_year, min(parcel_id) AS parcel_id FROM parcel_dim GROUP BY ALL),
compared AS (SELECT * FROM distinct_facts WHERE year IN (2017, 2018)),
dwellings AS (SELECT * FROM identities LEFT JOIN compared USING (parcel_dim_id, base_year))
SELECT family_id, family_size,
       if(bool_or(base_year = 2014 AND hu IS NULL), NULL, sum(hu) FILTER (base_year = 2014)) AS hu_before,
       if(bool_or(base_year = 2018 AND hu IS NULL), NULL, sum(hu) FILTER (base_year = 2018)) AS hu_after,
       hu_after - hu_before AS hu_chg
FROM parcel_lineage_families LEFT JOIN dwellings USING (parcel_id)
GROUP BY family_id, family_size
