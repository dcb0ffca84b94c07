-- Every country spelling, and its region group before and after codes are spelled out.
WITH spellings(source_table, raw_country) AS (
    SELECT 'customer_orders', country FROM customer_orders
    UNION ALL SELECT 'reseller_csv', country_region FROM reseller_csv
    UNION ALL SELECT 'dim_region', country FROM dim_region
    UNION ALL SELECT 'region_csv', country FROM region_csv
)
SELECT *,
       CASE raw_country WHEN 'US' THEN 'United States' WHEN 'UK' THEN 'United Kingdom'
            WHEN 'FR' THEN 'France' WHEN 'CA' THEN 'Canada' WHEN 'DE' THEN 'Germany'
            ELSE raw_country END AS recoded_country,
       CASE WHEN raw_country IN ('USA', 'Canada') THEN 'North America'
            WHEN raw_country IN ('UK', 'Germany', 'France') THEN 'Europe'
            ELSE 'Other' END AS region_group,
       CASE WHEN recoded_country IN ('USA', 'Canada') THEN 'North America'
            WHEN recoded_country IN ('UK', 'Germany', 'France') THEN 'Europe'
            ELSE 'Other' END AS recoded_region_group,
       region_group != recoded_region_group AS mappings_conflict
FROM (SELECT *, count(*) AS row_count FROM spellings GROUP BY ALL)
