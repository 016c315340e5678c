-- The total rows of the counties that some region lists.
SELECT row_id, county, jurisdiction
FROM postcensal_sheet
WHERE filter_code = '1' AND county IN (SELECT county FROM region_counties)
