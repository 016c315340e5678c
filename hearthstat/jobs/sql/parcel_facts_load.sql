-- Facts, dropped copies and dwellings per release, year and status.
SELECT ofm_vintage, estimate_year,
       CASE WHEN parcel_dim_id IS NULL THEN 'missing_key'
            WHEN total_pop IS NULL OR housing_units IS NULL OR occupied_housing_units IS NULL THEN 'missing_measure'
            WHEN total_pop < 0 OR housing_units < 0 OR occupied_housing_units < 0 THEN 'negative_measure'
            WHEN occupied_housing_units > housing_units THEN 'over_occupied'
            ELSE 'accepted' END AS status,
       count(*) AS fact_count, sum(copies - 1)::BIGINT AS repeat_count, sum(housing_units) AS housing_units
FROM (SELECT *, count(*) AS copies FROM parcel_facts GROUP BY ALL)
GROUP BY ALL
