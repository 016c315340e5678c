-- Parcels whose two newest releases differ by half a dwelling or more, once all facts have arrived.
WITH stocks AS (
    SELECT parcel_dim_id, estimate_year, ofm_vintage, if(bool_or(housing_units IS NULL), NULL, sum(housing_units)) AS hu,
           row_number() OVER (PARTITION BY parcel_dim_id, estimate_year ORDER BY ofm_vintage DESC) AS recency
    FROM (SELECT DISTINCT * FROM parcel_facts)
    GROUP BY parcel_dim_id, estimate_year, ofm_vintage
)
SELECT parcel_dim_id, estimate_year, n.ofm_vintage, o.ofm_vintage AS previous_vintage,
       n.hu, o.hu AS previous_hu, n.hu - o.hu AS revision
FROM stocks n JOIN stocks o USING (parcel_dim_id, estimate_year)
WHERE n.recency = 1 AND o.recency = 2 AND abs(n.hu - o.hu) >= 0.5
