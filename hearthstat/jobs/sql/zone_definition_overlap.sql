-- Residents covered by both, or by only one, of each two zone definitions.
WITH residents AS (
    SELECT pop, COLUMNS('hct_') IS NOT DISTINCT FROM 'in station area' FROM listed_facts WHERE year = 2023
),
pairs AS (
    SELECT 'hct_frequent_bus_area' AS zone_a, 'hct_station_area_current' AS zone_b,
           coalesce(sum(pop) FILTER (hct_frequent_bus_area AND hct_station_area_current), 0) AS pop_both,
           coalesce(sum(pop) FILTER (hct_frequent_bus_area AND NOT hct_station_area_current), 0) AS pop_only_a,
           coalesce(sum(pop) FILTER (NOT hct_frequent_bus_area AND hct_station_area_current), 0) AS pop_only_b
    FROM residents
    UNION ALL
    SELECT 'hct_frequent_bus_area' AS zone_a, 'hct_station_area_vision_2050' AS zone_b,
           coalesce(sum(pop) FILTER (hct_frequent_bus_area AND hct_station_area_vision_2050), 0) AS pop_both,
           coalesce(sum(pop) FILTER (hct_frequent_bus_area AND NOT hct_station_area_vision_2050), 0) AS pop_only_a,
           coalesce(sum(pop) FILTER (NOT hct_frequent_bus_area AND hct_station_area_vision_2050), 0) AS pop_only_b
    FROM residents
    UNION ALL
    SELECT 'hct_station_area_current' AS zone_a, 'hct_station_area_vision_2050' AS zone_b,
           coalesce(sum(pop) FILTER (hct_station_area_current AND hct_station_area_vision_2050), 0) AS pop_both,
           coalesce(sum(pop) FILTER (hct_station_area_current AND NOT hct_station_area_vision_2050), 0) AS pop_only_a,
           coalesce(sum(pop) FILTER (NOT hct_station_area_current AND hct_station_area_vision_2050), 0) AS pop_only_b
    FROM residents
)
SELECT *, pop_both / nullif(pop_both + pop_only_a + pop_only_b, 0) AS overlap_share FROM pairs
