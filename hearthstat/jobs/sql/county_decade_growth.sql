-- Each county's growth per decade, its annual rate and its strongest year.
WITH figures AS (
    SELECT county, year, number
    FROM intercensal_cells
    WHERE row_id IN (SELECT min(row_id) FROM intercensal_sheet WHERE county IS NOT NULL GROUP BY county)
),
peaks AS (
    SELECT n.county, o.year - o.year % 10 AS year, first(n.year ORDER BY n.number - o.number DESC, n.year) AS peak_year
    FROM figures n JOIN figures o ON o.county = n.county AND o.year = n.year - 1
    WHERE n.number IS NOT NULL AND o.number IS NOT NULL
    GROUP BY ALL
)
SELECT s.county, s.year AS start_year, s.number AS start_pop, e.number AS end_pop, end_pop - start_pop AS population_chg,
       CASE WHEN start_pop > 0 AND end_pop > 0 THEN pow(end_pop / start_pop, 0.1) - 1 END AS annual_rate, peak_year
FROM figures s
LEFT JOIN figures e ON e.county = s.county AND e.year = s.year + 10
LEFT JOIN peaks p ON p.county = s.county AND p.year = s.year
WHERE s.year IN (1960, 1970, 1980, 1990, 2000, 2010)
