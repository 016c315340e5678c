-- Every place's housing total for every year, gaps on the straight line.
WITH calendar AS (
    SELECT county, jurisdiction, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM known_totals
    GROUP BY county, jurisdiction
),
filled AS (
    SELECT c.*, b.total + if(b.year = a.year, 0, (a.total - b.total) * (c.year - b.year) / (a.year - b.year)) AS total,
           b.year <> a.year AS is_filled
    FROM calendar c
    ASOF JOIN known_totals b ON b.county = c.county AND b.jurisdiction = c.jurisdiction AND b.year <= c.year
    ASOF JOIN known_totals a ON a.county = c.county AND a.jurisdiction = c.jurisdiction AND a.year >= c.year
)
SELECT *, total - lag(total) OVER (PARTITION BY county, jurisdiction ORDER BY year) AS total_chg FROM filled
