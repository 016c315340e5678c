-- Every county's dwellings with a column per type.
SELECT * FROM county_stock
