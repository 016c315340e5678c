-- Dwellings by type, changes and shares of every city.
WITH pieces AS (
    SELECT county, jurisdiction, year, measure, first(coalesce(number, 0) ORDER BY row_id, cell_no) AS units
    FROM housing_cells
    WHERE filter_code = '4' AND county IS NOT NULL AND jurisdiction IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
cities AS (
    SELECT regexp_replace(jurisdiction, ' \(part\)', '') AS city, year,
           sum(units) FILTER (measure = 'sf') AS sf,
           sum(units) FILTER (measure = 'mf') AS mf,
           sum(units) FILTER (measure = 'mh') AS mh,
           sum(units) FILTER (measure = 'total') AS total
    FROM pieces
    GROUP BY ALL
)
SELECT city, year,
       sf, round_even(sf - lag(sf) OVER years, 0) + 0 AS sf_chg,
       sf_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS sf_per,
       mf, round_even(mf - lag(mf) OVER years, 0) + 0 AS mf_chg,
       mf_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS mf_per,
       mh, round_even(mh - lag(mh) OVER years, 0) + 0 AS mh_chg,
       mh_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS mh_per,
       total, round_even(total - lag(total) OVER years, 0) + 0 AS total_chg
FROM cities
WINDOW years AS (PARTITION BY city ORDER BY year)
