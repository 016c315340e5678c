-- Each permit for new dwellings with its parcel's stock at issue, and the year in which half of them had appeared.
WITH identities AS (SELECT DISTINCT parcel_dim_id, base_year, parcel_id FROM parcel_dim),
stocks AS (
    SELECT parcel_id, year, sum(hu) AS hu
    FROM distinct_facts JOIN identities USING (parcel_dim_id, base_year)
    GROUP BY ALL HAVING count(hu) = count(*)
),
started AS (
    SELECT permit_id, p.parcel_id, issued_on, dwellings, arg_max(hu, year) AS start_hu, max(year) AS start_year
    FROM building_permits p LEFT JOIN stocks s ON s.parcel_id = p.parcel_id AND make_date(year, 4, 1) <= issued_on
    WHERE permit_type = 'new' AND dwellings > 0
    GROUP BY ALL
)
SELECT permit_id, p.parcel_id, issued_on, dwellings, start_hu, min(year) AS built_year,
       CASE WHEN start_hu IS NULL THEN 'no_baseline' WHEN built_year IS NULL THEN 'not_seen' ELSE 'built' END AS status
FROM started p LEFT JOIN stocks s ON s.parcel_id = p.parcel_id AND year > start_year AND hu - start_hu >= dwellings / 2
GROUP BY permit_id, p.parcel_id, issued_on, dwellings, start_hu
