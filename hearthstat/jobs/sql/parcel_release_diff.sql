-- Parcel estimates added, removed or changed from release 2022 to 2023.
WITH sums AS (
    SELECT ofm_vintage, parcel_dim_id, year,
           if(bool_or(pop IS NULL), NULL, sum(pop)) AS pop,
           if(bool_or(hu IS NULL), NULL, sum(hu)) AS hu,
           if(bool_or(hh IS NULL), NULL, sum(hh)) AS hh
    FROM (SELECT DISTINCT * FROM dated_facts)
    WHERE parcel_dim_id IS NOT NULL AND year IN (
        SELECT year FROM dated_facts WHERE ofm_vintage = 2022 INTERSECT SELECT year FROM dated_facts WHERE ofm_vintage = 2023
    )
    GROUP BY ALL
)
SELECT parcel_dim_id, year,
       CASE WHEN o.ofm_vintage IS NULL THEN 'added' WHEN n.ofm_vintage IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
       o.pop AS old_pop, n.pop AS new_pop, o.hu AS old_hu, n.hu AS new_hu, o.hh AS old_hh, n.hh AS new_hh
FROM (SELECT * FROM sums WHERE ofm_vintage = 2022) o
FULL JOIN (SELECT * FROM sums WHERE ofm_vintage = 2023) n USING (parcel_dim_id, year)
WHERE o.ofm_vintage IS NULL OR n.ofm_vintage IS NULL
   OR abs(n.pop - o.pop) > 0.000001 OR (n.pop IS NULL) <> (o.pop IS NULL)
   OR abs(n.hu - o.hu) > 0.000001 OR (n.hu IS NULL) <> (o.hu IS NULL)
   OR abs(n.hh - o.hh) > 0.000001 OR (n.hh IS NULL) <> (o.hh IS NULL)
