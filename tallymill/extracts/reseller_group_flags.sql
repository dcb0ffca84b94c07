-- Whether each reseller's country is listed in each region group.
SELECT resellerkey, country_region,
       country_region IN ('USA', 'Canada') AS in_north_america,
       country_region IN ('UK', 'Germany', 'France') AS in_europe
FROM reseller_csv
