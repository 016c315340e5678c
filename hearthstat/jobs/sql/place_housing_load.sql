-- Every housing cell of every place.
SELECT row_id, cell_no, county, jurisdiction, housing_labels.year, coded AS variable, coalesce(whole, 0) AS estimate
FROM housing_cells JOIN housing_labels USING (heading)
WHERE filter_code IN ('1', '2', '3', '4') AND contains(translate(heading, 'HOUSING', 'housing'), 'housing')
