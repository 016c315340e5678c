-- A profile per release and year, with empty ones for what the transit report lacks.
WITH present AS (
    SELECT ofm_vintage, estimate_year, ofm_vintage = prescribed_vintage AS is_prescribed,
           count(*) AS row_count, count(*) - count(DISTINCT fact_id) AS repeat_count,
           count(DISTINCT parcel_dim_id) AS parcel_count,
           count(*) FILTER (parcel_dim_id IS NULL) AS null_key_rows,
           count(*) FILTER (pop IS NULL OR hu IS NULL OR hh IS NULL) AS null_measure_rows,
           min(loaded_at)::DATE AS first_loaded, max(loaded_at)::DATE AS last_loaded
    FROM dated_facts
    GROUP BY ALL
)
SELECT * FROM present
UNION ALL
SELECT CASE WHEN year < 2020 THEN 2020 WHEN year < 2023 THEN 2022 ELSE year END::INT, year::INT,
       true, 0, 0, 0, 0, 0, NULL, NULL
FROM range(2010, 2024) AS years(year)
WHERE year NOT IN (SELECT estimate_year FROM present WHERE is_prescribed)
