-- Every fact with the release and snapshot that its year prescribes.
SELECT fact_id, year, ofm_vintage, prescribed_vintage, base_year FROM dated_facts
