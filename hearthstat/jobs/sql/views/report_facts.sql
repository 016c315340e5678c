-- The listed facts of the transit report's years.
SELECT * FROM listed_facts WHERE year BETWEEN 2010 AND 2023
