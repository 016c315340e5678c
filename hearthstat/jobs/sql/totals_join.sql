-- Each zone class's totals beside those of its geography.
SELECT z.*, a.pop AS all_pop, a.hu AS all_hu, a.hh AS all_hh
FROM zone_totals z LEFT JOIN area_totals a ON a.year = z.year AND a.geography IS NOT DISTINCT FROM z.geography
