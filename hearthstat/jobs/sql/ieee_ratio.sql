-- Each parcel's yearly persons per dwelling.
SELECT *, pop / (hu + 0) AS persons_per_unit
FROM (
    SELECT parcel_dim_id, year, if(bool_or(pop IS NULL), NULL, sum(pop)) AS pop, if(bool_or(hu IS NULL), NULL, sum(hu)) AS hu
    FROM prescribed_facts
    GROUP BY ALL
)
