-- Per product name, the margin on costed lines and the sales without a cost. The percentage is
-- rounded in whole numbers, since DuckDB divides decimals as doubles.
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
    SELECT product, category, count(*) AS line_count,
           count(sales) FILTER (cost IS NULL) AS uncosted_lines,
           count(*) FILTER (profit < 0) AS loss_lines,
           coalesce(sum(sales) FILTER (cost IS NOT NULL), 0) AS costed,
           coalesce(sum(sales) FILTER (cost IS NULL), 0) AS uncosted,
           coalesce(sum(profit), 0)::DECIMAL(38, 4) AS earned
    FROM enriched GROUP BY ALL
)
SELECT product AS Product, category AS ProductCategory, line_count, uncosted_lines, loss_lines,
       costed::DOUBLE AS costed_sales, uncosted::DOUBLE AS uncosted_sales,
       earned::DOUBLE AS total_profit,
       sign(earned) * sign(costed) * (
           (abs(earned) * 200000000 + abs(costed) * 10000)::HUGEINT
           // nullif(abs(costed) * 20000, 0)::HUGEINT
       ) / 100 AS margin_pct
FROM totals
