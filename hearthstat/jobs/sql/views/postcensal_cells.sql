-- Every cell of the current population sheet; the year is null unless its heading is valid.
SELECT *,
       regexp_extract(replace(heading, '.', ' '), '^([0-9]{4}) Population (Census|Estimate¹?)$', 1) AS digits,
       try_cast(digits AS INT) AS year,
       if(regexp_full_match(cell_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(cell_text AS DOUBLE), NULL) AS number
FROM (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1)::INT AS cell_no, unnest(cells, recursive := true)
    FROM postcensal_sheet
)
