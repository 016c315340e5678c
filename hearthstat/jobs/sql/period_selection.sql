-- The facts of the report's years.
SELECT fact_id, ofm_vintage, estimate_year FROM parcel_facts WHERE estimate_year BETWEEN 2010 AND 2023
