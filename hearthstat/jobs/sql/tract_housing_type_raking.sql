-- Tract dwellings by type, scaled twenty times to the county's mix and back to the tract's total.
WITH RECURSIVE cells AS (
    SELECT county, tract_id, land_use, sum(hu) AS start_units
    FROM listed_facts
    WHERE year = 2023 AND hu > 0 AND county IS NOT NULL AND tract_id IS NOT NULL AND land_use IN ('sf', 'mf', 'mh')
    GROUP BY ALL
),
weights AS (
    SELECT county, measure AS land_use, first(if(number > 0, number, NULL) ORDER BY row_id, cell_no) AS weight
    FROM housing_cells
    WHERE filter_code = '1' AND year = 2023
    GROUP BY ALL
),
targets AS (
    SELECT county, land_use,
           if(bool_or(weight IS NULL) OVER kinds, NULL, sum(units) OVER kinds * weight / sum(weight) OVER kinds) AS goal
    FROM (SELECT county, land_use, sum(start_units) AS units FROM cells GROUP BY ALL)
    LEFT JOIN weights USING (county, land_use)
    WINDOW kinds AS (PARTITION BY county)
),
fitting AS (
    SELECT county, tract_id, land_use, start_units, goal, start_units AS fitted_units, 0 AS scalings
    FROM cells JOIN targets USING (county, land_use)
    UNION ALL
    SELECT county, tract_id, land_use, start_units, goal,
           fitted_units * CASE
               WHEN goal IS NULL THEN 1
               WHEN scalings % 2 = 0 THEN goal / sum(fitted_units) OVER (PARTITION BY county, land_use)
               ELSE sum(start_units) OVER tract / sum(fitted_units) OVER tract END,
           scalings + 1
    FROM fitting
    WHERE scalings < 40
    WINDOW tract AS (PARTITION BY county, tract_id)
)
SELECT county, tract_id, land_use, start_units, fitted_units FROM fitting WHERE scalings = 40
