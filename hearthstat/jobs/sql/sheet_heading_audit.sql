-- Every heading with its year, its measure and the kinds of cells beneath it.
SELECT series, heading, year, measure, count(*) AS cell_count,
       count(*) FILTER (cell_text IS NULL OR trim(cell_text, ' ') = '') AS blank_cells,
       count(*) FILTER (trim(cell_text, ' ') = '.') AS placeholder_cells,
       count(number) AS numeric_cells,
       cell_count - blank_cells - placeholder_cells - numeric_cells AS other_cells,
       count(number) FILTER (contains(cell_text, '.')) AS dotted_numbers
FROM (
    SELECT 'housing' AS series, heading, year, measure, cell_text, number FROM housing_cells
    UNION ALL
    SELECT 'postcensal', heading, year, if(year IS NULL, NULL, 'population'), cell_text, number FROM postcensal_cells
)
GROUP BY series, heading, year, measure
