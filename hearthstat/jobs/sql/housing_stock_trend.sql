-- Dwellings by type, changes and shares of the four counties and their Region.
WITH counties AS (SELECT * FROM county_stock WHERE county IN ('King', 'Kitsap', 'Pierce', 'Snohomish')),
with_total AS (
    SELECT county AS geography, year, sf, mf, mh, total FROM counties
    UNION ALL
    SELECT 'Region', year, sum(sf), sum(mf), sum(mh), sum(total) FROM counties GROUP BY year
)
SELECT year, geography,
       sf, round_even(sf - lag(sf) OVER years, 0) + 0 AS sf_chg,
       sf_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS sf_per,
       mf, round_even(mf - lag(mf) OVER years, 0) + 0 AS mf_chg,
       mf_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS mf_per,
       mh, round_even(mh - lag(mh) OVER years, 0) + 0 AS mh_chg,
       mh_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS mh_per,
       total, round_even(total - lag(total) OVER years, 0) + 0 AS total_chg
FROM with_total
WINDOW years AS (PARTITION BY geography ORDER BY year)
