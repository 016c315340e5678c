-- Every listing with all of its zone columns.
SELECT parcel_dim_id, base_year, COLUMNS('(?i)hct') FROM parcel_dim
