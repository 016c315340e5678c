-- Every housing heading split into year and label.
SELECT heading, cell_count, year, raw AS label FROM housing_labels
