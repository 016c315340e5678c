-- The report's facts under their short names.
SELECT fact_id, year, pop, hu, hh FROM prescribed_facts WHERE year BETWEEN 2010 AND 2023
