-- The share of housing growth inside the zone, under every zone definition.
WITH labelled AS (
    SELECT zone_column, year, county, hu, label IS NOT DISTINCT FROM 'in station area' AS inside
    FROM (SELECT * EXCLUDE (hct) FROM report_facts) UNPIVOT INCLUDE NULLS (label FOR zone_column IN (COLUMNS('(?i)hct')))
),
totals AS (
    SELECT zone_column, year, county,
           round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
           round_even(if(bool_or(inside AND hu IS NULL), NULL, sum(hu) FILTER (inside)), 0) AS hu_in_hct
    FROM labelled
    GROUP BY ALL
)
SELECT *, hu - lag(hu) OVER years + 0 AS hu_chg, hu_in_hct - lag(hu_in_hct) OVER years AS hu_in_hct_chg,
       hu_in_hct_chg / hu_chg AS hu_in_hct_per
FROM totals
WINDOW years AS (PARTITION BY zone_column, county ORDER BY year)
