-- Each reseller's region group.
SELECT resellerkey, country_region,
       CASE WHEN country_region IN ('USA', 'Canada') THEN 'North America'
            WHEN country_region IN ('UK', 'Germany', 'France') THEN 'Europe'
            ELSE 'Other' END AS region_group
FROM reseller_csv
