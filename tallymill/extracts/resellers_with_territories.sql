-- Each reseller with the territories whose country is its city.
SELECT resellerkey, city, salesterritorykey, region, country
FROM reseller_csv LEFT JOIN region_csv ON city = country
