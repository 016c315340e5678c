-- The transit report's totals and shares under the prescribed and the proposed rules, side by side.
WITH rules (side, first_year, last_year, release, snapshot) AS (
    VALUES ('old', 2010, 2017, 2020, 2014), ('old', 2018, 2019, 2020, 2018), ('old', 2020, 2022, 2022, 2018),
           ('old', 2023, 2023, 2023, 2018), ('old', 2024, 2024, 2024, 2018),
           ('new', 2010, 2017, 2020, 2014), ('new', 2018, 2018, 2020, 2018), ('new', 2019, 2019, 2022, 2018),
           ('new', 2020, 2023, 2024, 2018), ('new', 2024, 2024, 2024, 2023)
),
figures AS (
    SELECT side, estimate_year AS year, county_name, base_year IS NULL AS is_unmatched,
           hct_station_area_vision_2050 IS NOT DISTINCT FROM 'in station area' AS is_in,
           unnest(['pop', 'hu', 'hh']) AS measure, unnest([total_pop, housing_units, occupied_housing_units]) AS amount
    FROM parcel_facts fact
    JOIN rules ON estimate_year BETWEEN first_year AND last_year AND ofm_vintage = release
    LEFT JOIN parcel_dim listing ON fact.parcel_dim_id = listing.parcel_dim_id AND base_year = snapshot
),
totals AS (
    SELECT side, year, geography, measure, count(*) FILTER (is_unmatched) AS unmatched,
           round_even(if(bool_or(amount IS NULL), NULL, sum(amount)), 0) + 0 AS total,
           round_even(if(bool_or(is_in AND amount IS NULL), NULL, sum(amount) FILTER (is_in)), 0) + 0 AS in_hct
    FROM (SELECT *, unnest([county_name, 'Region']) AS geography FROM figures)
    GROUP BY side, year, geography, measure
),
shares AS (
    SELECT *, (in_hct - lag(in_hct) OVER years) / (total - lag(total) OVER years) AS in_hct_per
    FROM totals
    WINDOW years AS (PARTITION BY side, geography, measure ORDER BY year)
)
SELECT year, geography, measure,
       first(total) FILTER (side = 'old') AS old_total, first(total) FILTER (side = 'new') AS new_total,
       first(in_hct) FILTER (side = 'old') AS old_in_hct, first(in_hct) FILTER (side = 'new') AS new_in_hct,
       first(in_hct_per) FILTER (side = 'old') AS old_in_hct_per,
       first(in_hct_per) FILTER (side = 'new') AS new_in_hct_per,
       coalesce(first(unmatched) FILTER (side = 'old'), 0) AS old_unmatched,
       coalesce(first(unmatched) FILTER (side = 'new'), 0) AS new_unmatched
FROM shares
GROUP BY year, geography, measure
