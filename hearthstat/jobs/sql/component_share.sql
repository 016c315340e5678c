-- Each type's change and share of change per county.
SELECT county, year,
       sf, round_even(sf - lag(sf) OVER years, 0) + 0 AS sf_chg,
       sf_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS sf_per,
       mf, round_even(mf - lag(mf) OVER years, 0) + 0 AS mf_chg,
       mf_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS mf_per,
       mh, round_even(mh - lag(mh) OVER years, 0) + 0 AS mh_chg,
       mh_chg / (round_even(total - lag(total) OVER years, 0) + 0) AS mh_per,
       total, round_even(total - lag(total) OVER years, 0) + 0 AS total_chg
FROM county_stock
WINDOW years AS (PARTITION BY county ORDER BY year)
