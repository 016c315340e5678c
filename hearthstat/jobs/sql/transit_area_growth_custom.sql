-- The transit report for selected years and the current station areas, to one decimal.
WITH facts AS (
    SELECT year, unnest([county, 'Region']) AS place, pop, hu, hh,
           hct_station_area_current IS NOT DISTINCT FROM 'in station area' AS is_in,
           hct_station_area_current IS NOT DISTINCT FROM 'not in station area' AS is_out
    FROM listed_facts
    WHERE year IN (2011, 2017, 2019, 2020, 2024)
),
totals AS (
    SELECT year, place,
           round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 1) AS pop,
           round_even(if(bool_or(is_in AND pop IS NULL), NULL, sum(pop) FILTER (is_in)), 1) AS pop_in_hct,
           round_even(if(bool_or(is_out AND pop IS NULL), NULL, sum(pop) FILTER (is_out)), 1) AS pop_out_hct,
           round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 1) AS hu,
           round_even(if(bool_or(is_in AND hu IS NULL), NULL, sum(hu) FILTER (is_in)), 1) AS hu_in_hct,
           round_even(if(bool_or(is_out AND hu IS NULL), NULL, sum(hu) FILTER (is_out)), 1) AS hu_out_hct,
           round_even(if(bool_or(hh IS NULL), NULL, sum(hh)), 1) AS hh,
           round_even(if(bool_or(is_in AND hh IS NULL), NULL, sum(hh) FILTER (is_in)), 1) AS hh_in_hct,
           round_even(if(bool_or(is_out AND hh IS NULL), NULL, sum(hh) FILTER (is_out)), 1) AS hh_out_hct
    FROM facts
    GROUP BY year, place
)
SELECT year, if(place IN ('King', 'Kitsap', 'Pierce', 'Snohomish', 'Region'), place, NULL) AS geography,
       pop, pop_in_hct, pop_out_hct,
       round_even(pop - lag(pop) OVER years, 1) + 0 AS pop_chg,
       round_even(pop_in_hct - lag(pop_in_hct) OVER years, 1) + 0 AS pop_in_hct_chg,
       pop_in_hct_chg / pop_chg AS pop_in_hct_per,
       round_even(pop_out_hct - lag(pop_out_hct) OVER years, 1) + 0 AS pop_out_hct_chg,
       pop_out_hct_chg / pop_chg AS pop_out_hct_per,
       hu, hu_in_hct, hu_out_hct,
       round_even(hu - lag(hu) OVER years, 1) + 0 AS hu_chg,
       round_even(hu_in_hct - lag(hu_in_hct) OVER years, 1) + 0 AS hu_in_hct_chg,
       hu_in_hct_chg / hu_chg AS hu_in_hct_per,
       round_even(hu_out_hct - lag(hu_out_hct) OVER years, 1) + 0 AS hu_out_hct_chg,
       hu_out_hct_chg / hu_chg AS hu_out_hct_per,
       hh, hh_in_hct, hh_out_hct,
       round_even(hh - lag(hh) OVER years, 1) + 0 AS hh_chg,
       round_even(hh_in_hct - lag(hh_in_hct) OVER years, 1) + 0 AS hh_in_hct_chg,
       hh_in_hct_chg / hh_chg AS hh_in_hct_per,
       round_even(hh_out_hct - lag(hh_out_hct) OVER years, 1) + 0 AS hh_out_hct_chg,
       hh_out_hct_chg / hh_chg AS hh_out_hct_per
FROM totals
WINDOW years AS (PARTITION BY place ORDER BY year)
