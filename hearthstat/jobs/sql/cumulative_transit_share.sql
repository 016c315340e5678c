-- The zone's share of housing growth since the first year and over five years.
WITH sums AS (
    SELECT county, year,
           round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
           round_even(if(bool_or(is_in AND hu IS NULL), NULL, sum(hu) FILTER (is_in)), 0) AS hu_in_hct
    FROM report_facts
    GROUP BY ALL
),
totals AS (SELECT *, min(year) OVER (PARTITION BY county) AS since_year FROM sums WHERE hu + hu_in_hct IS NOT NULL)
SELECT t.county, t.year, t.since_year, t.hu, t.hu_in_hct,
       (t.hu_in_hct - s.hu_in_hct) / (t.hu - s.hu + 0) AS cumulative_share,
       (t.hu_in_hct - f.hu_in_hct) / (t.hu - f.hu + 0) AS five_year_share
FROM totals t
LEFT JOIN totals s ON s.county IS NOT DISTINCT FROM t.county AND s.year = t.since_year AND s.year < t.year
LEFT JOIN totals f ON f.county IS NOT DISTINCT FROM t.county AND f.year = t.year - 5
