-- County dwellings from all facts, compared with a build from those loaded before 2024.
WITH totals AS (
    SELECT build, year, county,
           round_even(if(bool_or(hu IS NULL), NULL, sum(hu)), 0) AS hu,
           round_even(if(bool_or(is_in AND hu IS NULL), NULL, sum(hu) FILTER (is_in)), 0) AS hu_in_hct
    FROM (
        SELECT *, 'first' AS build FROM listed_facts WHERE loaded_at < TIMESTAMP '2024-01-01'
        UNION ALL
        SELECT *, 'full' FROM listed_facts
    )
    GROUP BY ALL
),
builds AS (
    SELECT *, hu - lag(hu) OVER years AS hu_chg, hu_in_hct - lag(hu_in_hct) OVER years AS hu_in_hct_chg
    FROM totals
    WINDOW years AS (PARTITION BY build, county ORDER BY year)
)
SELECT n.* EXCLUDE (build),
       CASE WHEN o.year IS NULL THEN 'inserted'
            WHEN [n.hu, n.hu_in_hct, n.hu_chg, n.hu_in_hct_chg]
                 IS DISTINCT FROM [o.hu, o.hu_in_hct, o.hu_chg, o.hu_in_hct_chg] THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM builds n LEFT JOIN builds o ON o.build = 'first' AND o.year = n.year AND o.county IS NOT DISTINCT FROM n.county
WHERE n.build = 'full'
