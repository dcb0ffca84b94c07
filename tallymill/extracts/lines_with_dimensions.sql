-- Each sales line with all four keys and their names.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
)
SELECT salesordernumber, sales::DOUBLE AS sales,
       productkey, product AS Product, category AS ProductCategory,
       salesterritorykey, region AS Region, country AS Country,
       resellerkey, reseller AS Reseller, employeekey, salesperson AS Salesperson
FROM enriched
