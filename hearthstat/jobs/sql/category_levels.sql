-- Every listing with its reported geography and position.
SELECT parcel_dim_id, base_year, county_name,
       if(county_name IN ('King', 'Kitsap', 'Pierce', 'Snohomish', 'Region'), county_name, NULL) AS geography,
       list_position(['King', 'Kitsap', 'Pierce', 'Snohomish', 'Region'], county_name) AS position
FROM parcel_dim
