-- What each release loaded per day, once all facts have arrived.
SELECT ofm_vintage, loaded_at::DATE AS load_day, count(*) AS fact_count,
       count(*) FILTER (parcel_dim_id IS NULL OR pop IS NULL OR hu IS NULL OR hh IS NULL) AS incomplete_count,
       min(year) AS first_year, max(year) AS last_year, sum(hu) AS housing_units
FROM (SELECT DISTINCT * FROM dated_facts)
GROUP BY ALL
