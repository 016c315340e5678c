-- Every release's county totals, and their revision of the release before.
WITH totals AS (
    SELECT county_name AS county, year, ofm_vintage,
           round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 0) AS pop,
           round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu
    FROM dated_facts LEFT JOIN parcel_dim USING (parcel_dim_id, base_year)
    GROUP BY ALL
)
SELECT county, year, ofm_vintage, lag(ofm_vintage) OVER releases AS previous_vintage, pop, hu,
       pop - lag(pop) OVER releases AS pop_revision, hu - lag(hu) OVER releases AS hu_revision
FROM totals
WINDOW releases AS (PARTITION BY county, year ORDER BY ofm_vintage)
