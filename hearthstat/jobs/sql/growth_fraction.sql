-- Each county's change over its current level.
SELECT *, population_chg / (population + 0) AS population_per FROM period_change
