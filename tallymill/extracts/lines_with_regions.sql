-- Each sales line with its region.
SELECT salesordernumber, sales::DOUBLE AS sales,
       line.salesterritorykey, region AS Region, country AS Country
FROM fact_sales AS line
LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
