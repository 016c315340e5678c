-- The 25 parcels per county that gained the most dwellings from 2018 to 2023.
WITH stocks AS (
    SELECT parcel_dim_id, base_year,
           if(bool_or(year = 2018 AND hu IS NULL), NULL, sum(hu) FILTER (year = 2018)) AS hu_2018,
           if(bool_or(year = 2023 AND hu IS NULL), NULL, sum(hu) FILTER (year = 2023)) AS hu_2023,
           hu_2023 - hu_2018 AS gain
    FROM distinct_facts
    GROUP BY parcel_dim_id, base_year
)
SELECT county, row_number() OVER (PARTITION BY county ORDER BY gain DESC, parcel_dim_id)::INT AS gain_rank,
       parcel_dim_id, in_hct, hu_2018, hu_2023, gain
FROM stocks JOIN parcel_profiles USING (parcel_dim_id, base_year)
WHERE gain > 0
QUALIFY gain_rank <= 25
