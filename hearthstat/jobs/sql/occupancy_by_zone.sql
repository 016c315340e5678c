-- Occupancy rate and household size per year, county and zone class.
SELECT *, hh / (hu + 0) AS occupancy_rate, pop / (hh + 0) AS persons_per_household
FROM (
    SELECT year, county, zone_class,
           if(bool_or(pop IS NULL), NULL, sum(pop)) AS pop,
           if(bool_or(hu IS NULL), NULL, sum(hu)) AS hu,
           if(bool_or(hh IS NULL), NULL, sum(hh)) AS hh
    FROM report_facts
    GROUP BY ALL
)
