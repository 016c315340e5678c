-- Control totals of every release, year and county, each fact counted once per listing.
SELECT ofm_vintage, year, county_name AS county, count(*) AS fact_rows,
       count(*) FILTER (parcel_dim.base_year IS NULL) AS unmatched_rows,
       if(bool_or(pop IS NULL), NULL, sum(pop)) AS pop,
       if(bool_or(hu IS NULL), NULL, sum(hu)) AS hu,
       if(bool_or(hh IS NULL), NULL, sum(hh)) AS hh
FROM dated_facts LEFT JOIN parcel_dim USING (parcel_dim_id, base_year)
GROUP BY ofm_vintage, year, county_name
