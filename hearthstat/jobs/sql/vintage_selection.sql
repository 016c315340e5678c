-- The facts from their year's prescribed release.
SELECT fact_id, ofm_vintage, estimate_year FROM prescribed_facts
