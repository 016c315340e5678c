-- The report's facts with county and zone label.
SELECT fact_id, year, county, hct FROM report_facts
