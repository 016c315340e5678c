-- Dwellings per tract, with a column per year.
SELECT tract_id,
       max(hu) FILTER (year = 2010) AS hu_2010,
       max(hu) FILTER (year = 2011) AS hu_2011,
       max(hu) FILTER (year = 2012) AS hu_2012,
       max(hu) FILTER (year = 2013) AS hu_2013,
       max(hu) FILTER (year = 2014) AS hu_2014,
       max(hu) FILTER (year = 2015) AS hu_2015,
       max(hu) FILTER (year = 2016) AS hu_2016,
       max(hu) FILTER (year = 2017) AS hu_2017,
       max(hu) FILTER (year = 2018) AS hu_2018,
       max(hu) FILTER (year = 2019) AS hu_2019,
       max(hu) FILTER (year = 2020) AS hu_2020,
       max(hu) FILTER (year = 2021) AS hu_2021,
       max(hu) FILTER (year = 2022) AS hu_2022,
       max(hu) FILTER (year = 2023) AS hu_2023
FROM (SELECT tract_id, year, round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu FROM report_facts GROUP BY ALL)
WHERE tract_id IS NOT NULL
GROUP BY tract_id
