-- Sheet rows and years whose structure types miss the total.
WITH firsts AS (
    SELECT row_id, year, jurisdiction, measure, first(whole ORDER BY cell_no) AS units
    FROM housing_cells
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT row_id, year, jurisdiction,
       coalesce(sum(units) FILTER (measure = 'total'), 0) AS total,
       coalesce(sum(units) FILTER (measure <> 'total'), 0) AS type_sum,
       total - type_sum AS gap, (4 - count(units))::INT AS filled_cells
FROM firsts
GROUP BY row_id, year, jurisdiction
HAVING abs(gap) >= 0.5
