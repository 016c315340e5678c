-- The row labels of all three sheets.
SELECT 'postcensal' AS series, row_id, filter_code, county, jurisdiction FROM postcensal_sheet
UNION ALL
SELECT 'housing', row_id, filter_code, county, jurisdiction FROM housing_sheet
UNION ALL
SELECT 'intercensal', row_id, NULL, county, NULL FROM intercensal_sheet
