-- Rounded totals per geography and year.
SELECT geography, year,
       round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 0) AS pop,
       round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
       round_even(if(bool_or(hh IS NULL), NULL, sum(hh)), 0) AS hh
FROM geography_facts
GROUP BY ALL
