-- Parcel keys that their snapshot doesn't list.
SELECT parcel_dim_id, base_year,
       CASE WHEN parcel_dim_id IS NULL THEN 'null_key'
            WHEN parcel_dim_id IN (SELECT parcel_dim_id FROM parcel_dim) THEN 'other_snapshot'
            ELSE 'unknown_key' END AS reason,
       count(*) AS fact_rows, min(year) AS first_year, max(year) AS last_year, sum(hu) AS housing_units
FROM prescribed_facts ANTI JOIN parcel_dim USING (parcel_dim_id, base_year)
WHERE year BETWEEN 2010 AND 2023
GROUP BY parcel_dim_id, base_year
