-- The facts from their year's prescribed release, repeats included.
SELECT * FROM dated_facts WHERE ofm_vintage = prescribed_vintage
