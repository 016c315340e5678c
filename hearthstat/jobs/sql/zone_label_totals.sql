-- Totals per exact zone label, beside the county's population.
WITH per_label AS (
    SELECT year, county, hct,
           round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 0) AS pop,
           round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
           round_even(if(bool_or(hh IS NULL), NULL, sum(hh)), 0) AS hh
    FROM report_facts
    GROUP BY ALL
),
per_county AS (
    SELECT year, county, round_even(if(bool_or(pop IS NULL), NULL, sum(pop)), 0) AS county_pop
    FROM report_facts
    GROUP BY ALL
)
SELECT l.*, county_pop, pop / nullif(county_pop, 0) AS pop_share
FROM per_label l JOIN per_county c ON l.year = c.year AND l.county IS NOT DISTINCT FROM c.county
