-- Every housing heading with its spaced label.
SELECT heading, cell_count, year, spaced AS label FROM housing_labels
