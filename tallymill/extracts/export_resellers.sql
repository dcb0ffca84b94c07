-- The exported files hold the reseller list unchanged.
SELECT * FROM reseller_csv
