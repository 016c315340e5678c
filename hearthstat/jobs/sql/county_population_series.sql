-- Both population sheets as one long series.
SELECT series, row_id, county, year, population FROM spliced_series
