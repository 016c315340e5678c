-- The transit report's measures per tract.
WITH totals AS (
    SELECT tract_id, year,
           round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 0) AS pop,
           round_even(if(bool_or(is_in AND pop IS NULL), NULL, sum(pop) FILTER (is_in)), 0) AS pop_in_hct,
           round_even(if(bool_or(is_out AND pop IS NULL), NULL, sum(pop) FILTER (is_out)), 0) AS pop_out_hct,
           round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
           round_even(if(bool_or(is_in AND hu IS NULL), NULL, sum(hu) FILTER (is_in)), 0) AS hu_in_hct,
           round_even(if(bool_or(is_out AND hu IS NULL), NULL, sum(hu) FILTER (is_out)), 0) AS hu_out_hct,
           round_even(if(bool_or(hh IS NULL), NULL, sum(hh)), 0) AS hh,
           round_even(if(bool_or(is_in AND hh IS NULL), NULL, sum(hh) FILTER (is_in)), 0) AS hh_in_hct,
           round_even(if(bool_or(is_out AND hh IS NULL), NULL, sum(hh) FILTER (is_out)), 0) AS hh_out_hct
    FROM report_facts
    GROUP BY tract_id, year
)
SELECT tract_id, year,
       pop, pop_in_hct, pop_out_hct,
       round_even(pop - lag(pop) OVER years, 0) + 0 AS pop_chg,
       round_even(pop_in_hct - lag(pop_in_hct) OVER years, 0) + 0 AS pop_in_hct_chg,
       pop_in_hct_chg / pop_chg AS pop_in_hct_per,
       round_even(pop_out_hct - lag(pop_out_hct) OVER years, 0) + 0 AS pop_out_hct_chg,
       pop_out_hct_chg / pop_chg AS pop_out_hct_per,
       hu, hu_in_hct, hu_out_hct,
       round_even(hu - lag(hu) OVER years, 0) + 0 AS hu_chg,
       round_even(hu_in_hct - lag(hu_in_hct) OVER years, 0) + 0 AS hu_in_hct_chg,
       hu_in_hct_chg / hu_chg AS hu_in_hct_per,
       round_even(hu_out_hct - lag(hu_out_hct) OVER years, 0) + 0 AS hu_out_hct_chg,
       hu_out_hct_chg / hu_chg AS hu_out_hct_per,
       hh, hh_in_hct, hh_out_hct,
       round_even(hh - lag(hh) OVER years, 0) + 0 AS hh_chg,
       round_even(hh_in_hct - lag(hh_in_hct) OVER years, 0) + 0 AS hh_in_hct_chg,
       hh_in_hct_chg / hh_chg AS hh_in_hct_per,
       round_even(hh_out_hct - lag(hh_out_hct) OVER years, 0) + 0 AS hh_out_hct_chg,
       hh_out_hct_chg / hh_chg AS hh_out_hct_per
FROM totals
WINDOW years AS (PARTITION BY tract_id ORDER BY year)
