-- Each prescribed fact once per listing of its parcel, or once with null attributes.
SELECT *, county_name AS county, hct_station_area_vision_2050 AS hct,
       hct IS NOT DISTINCT FROM 'in station area' AS is_in,
       hct IS NOT DISTINCT FROM 'not in station area' AS is_out,
       CASE WHEN is_in THEN 'in' WHEN is_out THEN 'out' ELSE 'other' END AS zone_class
FROM prescribed_facts LEFT JOIN parcel_dim USING (parcel_dim_id, base_year)
