-- The cells behind each region's two reports, how many are blank or coerced, and whether the report is published.
WITH used AS (
    SELECT 'population' AS report, 'intercensal' AS series, county, year, cell_text AS text, number
    FROM intercensal_cells
    UNION ALL
    SELECT 'population', 'postcensal', county, year, cell_text, number
    FROM postcensal_cells
    WHERE filter_code = '1' AND year <> 2020
    UNION ALL
    SELECT 'housing', 'housing', left(jurisdiction, -7), year, undotted, whole
    FROM housing_cells
    WHERE jurisdiction LIKE '% County' AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY jurisdiction, year, measure ORDER BY row_id, cell_no) = 1
)
SELECT region_id, report, count(*) AS cell_count,
       count(*) FILTER (trim(coalesce(text, ''), ' ') = '') AS blank_cells,
       count(*) FILTER (number IS NULL) - blank_cells AS coerced_cells,
       if(100 * coerced_cells > cell_count, 'refused', 'published') AS status,
       CASE WHEN status = 'refused' THEN 0
            WHEN report = 'population' THEN cell_count + count(DISTINCT (series, year))
            ELSE count(DISTINCT (county, year)) + count(DISTINCT year) END AS published_rows
FROM used JOIN region_members USING (county)
GROUP BY region_id, report
