-- One row per row and year column of the closed population sheet.
SELECT row_id, county, heading, cell_text, 1 AS cell_no, right(heading, 4)::INT AS year,
       if(regexp_full_match(cell_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(cell_text AS DOUBLE), NULL) AS number
FROM intercensal_sheet UNPIVOT INCLUDE NULLS (cell_text FOR heading IN (COLUMNS('_of_total_population_[0-9]{4}$')))
