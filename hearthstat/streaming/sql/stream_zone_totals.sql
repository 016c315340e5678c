-- Totals per year, county and zone class once all facts have arrived.
SELECT year, county, zone_class, count(*) AS fact_rows,
       round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 0) AS pop,
       round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
       round_even(if(bool_or(hh IS NULL), NULL, sum(hh)), 0) AS hh
FROM listed_facts
GROUP BY ALL
