-- Every population cell of every place.
SELECT row_id, cell_no, try_cast(filter_code AS INT) AS summary_level, county,
       regexp_replace(jurisdiction, ' \(part\)', '') AS place, contains(jurisdiction, ' (part)') AS is_split,
       year, number AS population
FROM postcensal_cells
WHERE filter_code IN ('1', '2', '3', '4') AND contains(translate(heading, 'POULATIN', 'poulatin'), 'population')
