-- The fact rows and columns that the transit report reads.
SELECT parcel_dim_id, estimate_year, total_pop, housing_units, occupied_housing_units
FROM prescribed_facts
WHERE year BETWEEN 2010 AND 2023
