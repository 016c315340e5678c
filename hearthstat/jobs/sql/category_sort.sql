-- The yearly totals in report order.
SELECT * REPLACE (if(geography IN ('King', 'Kitsap', 'Pierce', 'Snohomish', 'Region'), geography, NULL) AS geography)
FROM area_totals
ORDER BY list_position(['King', 'Kitsap', 'Pierce', 'Snohomish', 'Region'], geography) NULLS LAST, year
