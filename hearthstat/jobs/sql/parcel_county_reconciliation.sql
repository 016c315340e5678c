-- Parcel sums beside the published county totals.
WITH sums AS (
    SELECT year, county, if(bool_or(pop IS NULL), NULL, sum(pop)) AS parcel_pop,
           if(bool_or(hu IS NULL), NULL, sum(hu)) AS parcel_hu
    FROM listed_facts
    WHERE year >= 2020 AND county IS NOT NULL
    GROUP BY ALL
)
SELECT year, county, parcel_pop, population AS published_pop, parcel_pop - population AS pop_gap,
       parcel_hu, housing_units AS published_hu, parcel_hu - housing_units AS hu_gap
FROM sums LEFT JOIN published_population USING (county, year) LEFT JOIN published_housing USING (county, year)
