-- Yearly changes more than five median absolute deviations from the place's median.
WITH changes AS (
    SELECT n.county, n.jurisdiction, n.year, n.total - o.total AS total_chg
    FROM known_totals n JOIN known_totals o ON o.county = n.county AND o.jurisdiction = n.jurisdiction AND o.year = n.year - 1
),
places AS (
    SELECT county, jurisdiction, median(total_chg) AS median_chg, mad(total_chg) AS spread
    FROM changes
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT *
FROM changes JOIN places USING (county, jurisdiction)
WHERE abs(total_chg - median_chg) > 5 * greatest(spread, 1)
