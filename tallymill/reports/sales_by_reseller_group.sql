-- Buying resellers, lines, sales and profit per region group and business type.
WITH represented AS (
    SELECT resellerkey, businesstype,
           CASE WHEN country_region IN ('USA', 'Canada') THEN 'North America'
                WHEN country_region IN ('UK', 'Germany', 'France') THEN 'Europe'
                ELSE 'Other' END AS region_group
    FROM reseller_csv
    QUALIFY row_number() OVER (PARTITION BY resellerkey ORDER BY country_region, businesstype) = 1
)
SELECT region_group, businesstype,
       count(DISTINCT resellerkey) AS resellers,
       count(*) AS total_orders,
       round(sum(sales), 2)::DOUBLE AS total_sales,
       sum(round(sales - cost, 2))::DOUBLE AS total_profit
FROM fact_sales LEFT JOIN represented USING (resellerkey)
GROUP BY ALL
