-- Yearly sums and changes per parcel, across both snapshots.
WITH sums AS (
    SELECT parcel_id, year,
           if(bool_or(pop IS NULL), NULL, sum(pop)) AS pop,
           if(bool_or(hu IS NULL), NULL, sum(hu)) AS hu,
           if(bool_or(hh IS NULL), NULL, sum(hh)) AS hh
    FROM distinct_facts
    JOIN (SELECT DISTINCT parcel_dim_id, base_year, parcel_id FROM parcel_dim) USING (parcel_dim_id, base_year)
    WHERE year BETWEEN 2010 AND 2023 AND parcel_id IS NOT NULL
    GROUP BY ALL
)
SELECT parcel_id, year, lag(year) OVER years AS previous_year, pop, hu, hh,
       pop - lag(pop) OVER years AS pop_chg,
       hu - lag(hu) OVER years AS hu_chg,
       hh - lag(hh) OVER years AS hh_chg
FROM sums
WINDOW years AS (PARTITION BY parcel_id ORDER BY year)
