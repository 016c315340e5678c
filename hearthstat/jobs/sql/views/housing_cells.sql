-- Every cell of the housing sheet; year and measure are null unless its heading is valid.
SELECT *,
       regexp_extract(
           translate(heading, '.¹', ' '),
           '^([0-9]{4}) (?:Census Count|Postcensal Estimate|Census-Based Estimate)'
               || ' of (One Unit|Two or More|Mobile Home and Special|Total) Housing Units$',
           ['digits', 'kind']
       ) AS parsed,
       try_cast(parsed['digits'] AS INT) AS year,
       CASE parsed['kind'] WHEN 'One Unit' THEN 'sf' WHEN 'Two or More' THEN 'mf'
            WHEN 'Mobile Home and Special' THEN 'mh' WHEN 'Total' THEN 'total' END AS measure,
       replace(cell_text, '.', ' ') AS undotted,
       if(regexp_full_match(cell_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(cell_text AS DOUBLE), NULL) AS number,
       if(regexp_full_match(undotted, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(undotted AS DOUBLE), NULL) AS whole
FROM (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1)::INT AS cell_no, unnest(cells, recursive := true)
    FROM housing_sheet
)
