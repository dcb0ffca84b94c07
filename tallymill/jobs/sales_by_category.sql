-- Lines, sales and profit per product category, largest sales first.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
)
SELECT category AS ProductCategory,
       count(*) AS total_orders,
       round(sum(sales), 2)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit
FROM enriched
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST
