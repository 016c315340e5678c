-- Every housing heading with its type code.
SELECT heading, cell_count, year, coded AS label FROM housing_labels
