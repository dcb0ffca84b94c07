-- Totals for every combination of region, salesperson and category, with all subtotals.
WITH enriched AS (
    SELECT line.*, round(sales - cost, 2) AS profit,
           product, category, region, country, reseller, salesperson
    FROM fact_sales AS line
    LEFT JOIN dim_product USING (productkey)
    LEFT JOIN dim_reseller USING (resellerkey)
    LEFT JOIN dim_salesperson USING (employeekey)
    LEFT JOIN dim_region ON line.salesterritorykey = dim_region.salesterritorykey::HUGEINT + 1
)
SELECT grouping(region, salesperson, category)::INTEGER AS rolled_up,
       region AS Region, country AS Country, salesperson AS Salesperson,
       category AS ProductCategory,
       count(*) AS total_orders,
       round(sum(sales), 2)::DOUBLE AS total_sales,
       sum(profit)::DOUBLE AS total_profit
FROM enriched
GROUP BY CUBE ((enriched.region, enriched.country), enriched.salesperson, enriched.category)
HAVING count(*) > 0
