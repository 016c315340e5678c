-- Both series' figure for 2020 per county.
WITH closed AS (
    SELECT county, first(number ORDER BY row_id) AS population
    FROM intercensal_cells
    WHERE year = 2020 AND county IS NOT NULL
    GROUP BY county
)
SELECT coalesce(i.county, p.county) AS county, i.population AS intercensal_pop, p.population AS postcensal_pop,
       p.population - i.population AS gap,
       CASE WHEN p.county IS NULL THEN 'intercensal_only' WHEN i.county IS NULL THEN 'postcensal_only'
            WHEN gap IS NULL THEN 'not_numeric' WHEN gap = 0 THEN 'equal' ELSE 'different' END AS status
FROM closed i FULL JOIN (SELECT * FROM published_population WHERE year = 2020) p ON i.county = p.county
