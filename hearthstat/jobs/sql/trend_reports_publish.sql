-- What the three published reports hold per geography.
SELECT report, geography, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year, sum(change) AS net_change
FROM (
    SELECT 'population_trend' AS report, geography, year, population_chg AS change FROM population_trend
    UNION ALL
    SELECT 'housing_stock_trend', geography, year, total_chg FROM housing_stock_trend
    UNION ALL
    SELECT 'transit_area_growth', geography, year, pop_chg FROM transit_area_growth
)
GROUP BY ALL
