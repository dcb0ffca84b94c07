-- The ten best-selling product names of each category in each country.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
),
totals AS (
    SELECT country, category, product, sum(sales) AS sales
    FROM enriched WHERE product IS NOT NULL AND sales IS NOT NULL GROUP BY ALL
)
SELECT country AS Country, category AS ProductCategory,
       (row_number() OVER (market ORDER BY sales DESC, product))::INTEGER AS sales_rank,
       product AS Product, sales::DOUBLE AS total_sales,
       sales::DOUBLE / nullif(sum(sales) OVER market, 0)::DOUBLE AS sales_share
FROM totals
WINDOW market AS (PARTITION BY country, category)
QUALIFY sales_rank <= 10
