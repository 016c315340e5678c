-- The transit report's facts with their parcel, county and zone label.
SELECT fact_id, year, ofm_vintage, base_year, parcel_dim_id, parcel_id, county, hct,
       total_pop, housing_units, occupied_housing_units
FROM report_facts
