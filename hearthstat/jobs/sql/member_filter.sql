-- The listings in one of the report's counties.
SELECT parcel_dim_id, base_year, county_name FROM parcel_dim WHERE county_name IN ('King', 'Kitsap', 'Pierce', 'Snohomish')
