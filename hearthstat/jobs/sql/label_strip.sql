-- Every housing heading with its label free of method and footnote marks.
SELECT heading, cell_count, year, stripped AS label FROM housing_labels
