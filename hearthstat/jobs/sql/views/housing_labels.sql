-- Every housing heading, with its label at each stage of cleaning.
SELECT heading, cell_count, try_cast(regexp_extract(heading, '^[0-9]{4}') AS INT) AS year,
       substr(heading, 5) AS raw,
       replace(raw, '.', ' ') AS spaced,
       replace(replace(replace(replace(spaced,
           ' Census Count of ', ''), ' Postcensal Estimate of ', ''),
           ' Census-Based Estimate of ', ''), '¹', '') AS stripped,
       replace(replace(replace(replace(stripped,
           'One Unit Housing Units', 'sf'), 'Two or More Housing Units', 'mf'),
           'Mobile Home and Special Housing Units', 'mh'), 'Total Housing Units', 'total') AS coded
FROM (SELECT heading, count(*) AS cell_count FROM housing_cells GROUP BY heading)
