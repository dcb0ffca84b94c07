-- Every sales line with its profit and the names of its four dimensions.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
)
SELECT salesordernumber AS SalesOrderNumber, orderdate AS OrderDate, quantity AS Quantity,
       sales::DOUBLE AS Sales, cost::DOUBLE AS Cost, profit::DOUBLE AS Profit,
       product AS Product, category AS ProductCategory, region AS Region, country AS Country,
       reseller AS Reseller, salesperson AS Salesperson
FROM enriched
