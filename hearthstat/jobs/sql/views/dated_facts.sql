-- Every fact with short measure names, and the release and snapshot that its year prescribes.
SELECT *, estimate_year AS year, total_pop AS pop, housing_units AS hu, occupied_housing_units AS hh,
       CASE WHEN estimate_year < 2020 THEN 2020 WHEN estimate_year < 2023 THEN 2022
            ELSE estimate_year END AS prescribed_vintage,
       CASE WHEN estimate_year < 2018 THEN 2014 ELSE 2018 END AS base_year
FROM parcel_facts
