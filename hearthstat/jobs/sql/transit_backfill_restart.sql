-- The transit report's yearly totals, as one unbroken run gives them.
SELECT year, geography IS NOT DISTINCT FROM 'Region' AS is_region, nullif(geography, 'Region') AS county,
       round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 0) AS pop,
       round_even(if(bool_or(is_in AND pop IS NULL), NULL, sum(pop) FILTER (is_in)), 0) AS pop_in_hct,
       round_even(if(bool_or(is_out AND pop IS NULL), NULL, sum(pop) FILTER (is_out)), 0) AS pop_out_hct,
       round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
       round_even(if(bool_or(is_in AND hu IS NULL), NULL, sum(hu) FILTER (is_in)), 0) AS hu_in_hct,
       round_even(if(bool_or(is_out AND hu IS NULL), NULL, sum(hu) FILTER (is_out)), 0) AS hu_out_hct,
       round_even(if(bool_or(hh IS NULL), NULL, sum(hh)), 0) AS hh,
       round_even(if(bool_or(is_in AND hh IS NULL), NULL, sum(hh) FILTER (is_in)), 0) AS hh_in_hct,
       round_even(if(bool_or(is_out AND hh IS NULL), NULL, sum(hh) FILTER (is_out)), 0) AS hh_out_hct
FROM geography_facts
GROUP BY year, geography
