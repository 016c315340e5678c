-- Parcel populations scaled to their county's published total.
WITH sums AS (
    SELECT parcel_dim_id, year, county, coalesce(sum(pop), 0) AS pop
    FROM distinct_facts JOIN parcel_profiles USING (parcel_dim_id, base_year)
    WHERE year >= 2020 AND county IS NOT NULL
    GROUP BY ALL
)
SELECT sums.*, population / nullif(sum(pop) OVER (PARTITION BY county, year), 0) AS factor, pop * factor AS scaled_pop
FROM sums LEFT JOIN published_population USING (county, year)
