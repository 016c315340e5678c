-- Each city's shares of growth inside and outside station areas.
WITH totals AS (
    SELECT city_name AS city, year,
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
    GROUP BY city_name, year
)
SELECT city, year,
       (pop_in_hct - lag(pop_in_hct) OVER years) / (pop - lag(pop) OVER years + 0) AS pop_in_hct_per,
       (pop_out_hct - lag(pop_out_hct) OVER years) / (pop - lag(pop) OVER years + 0) AS pop_out_hct_per,
       (hu_in_hct - lag(hu_in_hct) OVER years) / (hu - lag(hu) OVER years + 0) AS hu_in_hct_per,
       (hu_out_hct - lag(hu_out_hct) OVER years) / (hu - lag(hu) OVER years + 0) AS hu_out_hct_per,
       (hh_in_hct - lag(hh_in_hct) OVER years) / (hh - lag(hh) OVER years + 0) AS hh_in_hct_per,
       (hh_out_hct - lag(hh_out_hct) OVER years) / (hh - lag(hh) OVER years + 0) AS hh_out_hct_per
FROM totals
WINDOW years AS (PARTITION BY city ORDER BY year)
