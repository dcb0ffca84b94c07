-- Each reseller with its region group, once per territory whose country is its city.
SELECT resellerkey, reseller, businesstype, city,
       state_province AS "state-province", country_region AS "country-region",
       CASE WHEN country_region IN ('USA', 'Canada') THEN 'North America'
            WHEN country_region IN ('UK', 'Germany', 'France') THEN 'Europe'
            ELSE 'Other' END AS region_group
FROM reseller_csv LEFT JOIN region_csv ON city = country
