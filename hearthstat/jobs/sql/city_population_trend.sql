-- Population, change and growth fraction of every city.
WITH pieces AS (
    SELECT county, jurisdiction, year, first(number ORDER BY row_id, cell_no) AS population
    FROM postcensal_cells
    WHERE filter_code = '4' AND county IS NOT NULL AND jurisdiction IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
cities AS (
    SELECT regexp_replace(jurisdiction, ' \(part\)', '') AS city, year, count(*) AS pieces,
           if(bool_or(population IS NULL), NULL, sum(population)) AS population
    FROM pieces
    GROUP BY ALL
)
SELECT *, round_even(population - lag(population) OVER years, 0) + 0 AS population_chg,
       population_chg / (population + 0) AS population_per
FROM cities
WINDOW years AS (PARTITION BY city ORDER BY year)
