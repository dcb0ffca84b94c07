-- Every sales line exactly once, named by the first row that each dimension has for its key.
WITH products AS (SELECT DISTINCT ON (productkey) * FROM dim_product ORDER BY product, category),
regions AS (SELECT DISTINCT ON (salesterritorykey) * FROM dim_region ORDER BY region, country),
resellers AS (SELECT DISTINCT ON (resellerkey) * FROM dim_reseller ORDER BY reseller),
salespeople AS (SELECT DISTINCT ON (employeekey) * FROM dim_salesperson ORDER BY salesperson)
SELECT salesordernumber AS SalesOrderNumber, orderdate AS OrderDate, quantity AS Quantity,
       sales::DOUBLE AS Sales, cost::DOUBLE AS Cost, round(sales - cost, 2)::DOUBLE AS Profit,
       product AS Product, category AS ProductCategory, region AS Region, country AS Country,
       reseller AS Reseller, salesperson AS Salesperson
FROM fact_sales AS line
LEFT JOIN products USING (productkey)
LEFT JOIN resellers USING (resellerkey)
LEFT JOIN salespeople USING (employeekey)
LEFT JOIN regions ON line.salesterritorykey = regions.salesterritorykey::HUGEINT + 1
